WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^amt_')), COLUMNS('^amt_'), NULL)
    FROM installments_payments
)
SELECT sk_id_curr, avg(COLUMNS('amt_.*')) AS '\0_mean', min(COLUMNS('amt_.*')) AS '\0_min',
       max(COLUMNS('amt_.*')) AS '\0_max', coalesce(sum(COLUMNS('amt_.*')), 0) AS '\0_sum',
       count(COLUMNS('amt_.*')) AS '\0_count'
FROM numbers
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
