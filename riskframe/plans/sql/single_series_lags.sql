WITH numbers AS (
    SELECT sk_id_curr, app_date,
           if(isfinite(COLUMNS('^amt_annuity')), COLUMNS('^amt_annuity'), NULL)
    FROM application_train
), ordered AS (
    SELECT *, amt_annuity AS own,
           row_number() OVER (ORDER BY app_date, sk_id_curr) AS place
    FROM numbers
), filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (ORDER BY place) AS carried FROM ordered
)
SELECT * EXCLUDE (own, place, carried),
       lag(own, 1) OVER series AS amt_annuity_lag_1,
       own - lag(own, 1) OVER series AS amt_annuity_diff_1,
       carried / nullif(lag(carried, 1) OVER series, 0) - 1 AS amt_annuity_pct_change_1,
       lag(own, 7) OVER series AS amt_annuity_lag_7,
       own - lag(own, 7) OVER series AS amt_annuity_diff_7,
       carried / nullif(lag(carried, 7) OVER series, 0) - 1 AS amt_annuity_pct_change_7
FROM filled
WINDOW series AS (ORDER BY place)
