WITH numbers AS (
    SELECT sk_id_prev,
           if(isfinite(COLUMNS('^(amt|hour|days|cnt|extra)_')), COLUMNS('^(amt|hour|days|cnt|extra)_'), NULL)
    FROM previous_application
), quartiles AS (
    SELECT *, quantile_cont(found_value, [0.25, 0.75]) OVER (PARTITION BY column_name) AS q
    FROM numbers UNPIVOT (found_value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_prev))))
)
SELECT sk_id_prev, column_name, found_value,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound
FROM quartiles
WHERE found_value NOT BETWEEN lower_bound AND upper_bound
