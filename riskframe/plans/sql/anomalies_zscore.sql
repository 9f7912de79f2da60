WITH numbers AS (
    SELECT sk_id_bureau,
           if(isfinite(COLUMNS('^(days|amt|cnt|credit_day)_')), COLUMNS('^(days|amt|cnt|credit_day)_'), NULL)
    FROM bureau
)
SELECT sk_id_bureau, column_name, found_value,
       (found_value - avg(found_value) OVER whole) / nullif(stddev_pop(found_value) OVER whole, 0) AS z_score
FROM numbers UNPIVOT (found_value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_bureau))))
WINDOW whole AS (PARTITION BY column_name)
QUALIFY abs(z_score) > 3
