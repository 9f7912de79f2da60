WITH numbers AS (
    SELECT sk_id_prev, sk_id_curr,
           if(isfinite(COLUMNS('^(num|days|amt)_')), COLUMNS('^(num|days|amt)_'), NULL)
    FROM installments_payments
)
SELECT sk_id_prev, sk_id_curr,
       if(COLUMNS('^(num|days|amt)_') IS NULL, NULL, least(
           greatest(COLUMNS('^(num|days|amt)_'), quantile_cont(COLUMNS('^(num|days|amt)_'), 0.05) OVER ()),
           quantile_cont(COLUMNS('^(num|days|amt)_'), 0.95) OVER ()))
FROM numbers
