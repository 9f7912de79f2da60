WITH numbers AS (
    SELECT sk_id_curr, sk_id_prev,
           if(isfinite(COLUMNS('^(num|days|amt)_')), COLUMNS('^(num|days|amt)_'), NULL)
    FROM installments_payments
)
SELECT sk_id_curr, sk_id_prev, count(*) AS amt_payment_size, median(amt_payment) AS amt_payment_median,
       var_samp(amt_payment) AS amt_payment_var, stddev_samp(amt_payment) AS amt_payment_std,
       count(DISTINCT days_entry_payment) AS days_entry_payment_nunique,
       count(DISTINCT amt_instalment) AS amt_instalment_nunique
FROM numbers
WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
GROUP BY sk_id_curr, sk_id_prev
