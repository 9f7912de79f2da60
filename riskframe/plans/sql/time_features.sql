WITH numbers AS (
    SELECT sk_id_curr, app_date,
           if(isfinite(COLUMNS('^days_')), COLUMNS('^days_'), NULL)
    FROM application_train
)
SELECT sk_id_curr,
       year(app_date)::INTEGER AS app_date_year,
       month(app_date)::INTEGER AS app_date_month,
       day(app_date)::INTEGER AS app_date_day,
       (isodow(app_date) - 1)::INTEGER AS app_date_dayofweek,
       dayofyear(app_date)::INTEGER AS app_date_dayofyear,
       quarter(app_date)::INTEGER AS app_date_quarter,
       if(isodow(app_date) > 5, 1, 0) AS app_date_is_weekend,
       floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(app_date)) / 86400e6)::BIGINT AS app_date_days_since,
       sin(2 * pi() * month(app_date) / 12) AS app_date_sin_month,
       cos(2 * pi() * month(app_date) / 12) AS app_date_cos_month,
       sin(2 * pi() * day(app_date) / 31) AS app_date_sin_day,
       cos(2 * pi() * day(app_date) / 31) AS app_date_cos_day,
       -days_birth / 365.25 AS applicant_age_years,
       -days_employed / 365.25 AS employment_years,
       -days_registration / 365.25 AS registration_years,
       days_employed / nullif(days_birth, 0) AS employment_to_age_ratio
FROM numbers
