WITH numbers AS (
    SELECT sk_id_bureau, sk_id_curr, credit_active, credit_type,
           if(isfinite(COLUMNS('^(days|amt|cnt|credit_day)_')), COLUMNS('^(days|amt|cnt|credit_day)_'), NULL)
    FROM bureau
)
SELECT sk_id_bureau, sk_id_curr, credit_active, credit_type,
       coalesce(COLUMNS('^(days|amt|cnt|credit_day)_'), avg(COLUMNS('^(days|amt|cnt|credit_day)_')) OVER ())
FROM numbers
