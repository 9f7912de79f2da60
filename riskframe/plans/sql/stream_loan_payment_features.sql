WITH numbers AS (
    SELECT sk_id_prev,
           if(isfinite(COLUMNS('^(num|days|amt)_')), COLUMNS('^(num|days|amt)_'), NULL)
    FROM installments_payments
), payments AS (
    SELECT *, amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
           days_entry_payment - days_instalment AS days_late
    FROM numbers
    WHERE sk_id_prev IS NOT NULL
), loans AS (
    SELECT sk_id_prev, count(*) AS payment_rows,
           count(DISTINCT num_instalment_version) AS inst_num_instalment_version_nunique,
           max(num_instalment_number) AS inst_num_instalment_number_max,
           min(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_min',
           max(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_max',
           avg(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_mean',
           coalesce(sum(COLUMNS('^(amt_.*|days_late)')), 0) AS 'inst_\0_sum'
    FROM payments
    GROUP BY sk_id_prev
)
FROM loans
