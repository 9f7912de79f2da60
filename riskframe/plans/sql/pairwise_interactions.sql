WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL)
    FROM application_train
), places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE application_train)
), cells AS MATERIALIZED (
    FROM (FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr)))))
    JOIN places USING (column_name)
)
SELECT a.sk_id_curr, a.column_name || '_x_' || b.column_name AS feature, a.value * b.value AS feature_value
FROM cells AS a
JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.place < b.place
