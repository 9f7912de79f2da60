WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL)
    FROM application_train
)
SELECT sk_id_curr,
       if(abs(COLUMNS('^(amt|cnt|days|ext|car|has)_') - avg(COLUMNS('^(amt|cnt|days|ext|car|has)_')) OVER ())
           > 3 * nullif(stddev_pop(COLUMNS('^(amt|cnt|days|ext|car|has)_')) OVER (), 0),
           NULL, COLUMNS('^(amt|cnt|days|ext|car|has)_'))
FROM numbers
