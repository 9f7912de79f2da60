WITH numbers AS (
    SELECT sk_id_prev,
           if(isfinite(COLUMNS('^(amt|hour|days|cnt|extra)_')), COLUMNS('^(amt|hour|days|cnt|extra)_'), NULL)
    FROM previous_application
)
SELECT sk_id_prev,
       (COLUMNS('^(amt|hour|days|cnt|extra)_') - min(COLUMNS('^(amt|hour|days|cnt|extra)_')) OVER ())
           / coalesce(nullif(max(COLUMNS('^(amt|hour|days|cnt|extra)_')) OVER ()
                             - min(COLUMNS('^(amt|hour|days|cnt|extra)_')) OVER (), 0), 1)
FROM numbers
