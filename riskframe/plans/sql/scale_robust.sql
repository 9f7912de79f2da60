WITH numbers AS (
    SELECT sk_id_bureau,
           if(isfinite(COLUMNS('^(days|amt|cnt|credit_day)_')), COLUMNS('^(days|amt|cnt|credit_day)_'), NULL)
    FROM bureau
)
SELECT sk_id_bureau,
       (COLUMNS('^(days|amt|cnt|credit_day)_') - median(COLUMNS('^(days|amt|cnt|credit_day)_')) OVER ())
           / coalesce(nullif(quantile_cont(COLUMNS('^(days|amt|cnt|credit_day)_'), 0.75) OVER ()
                             - quantile_cont(COLUMNS('^(days|amt|cnt|credit_day)_'), 0.25) OVER (), 0), 1)
FROM numbers
