WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL)
    FROM application_train
), places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE application_train)
), cells AS MATERIALIZED (
    FROM (FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr)))))
    JOIN places USING (column_name)
), ranked AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value + b.value IS NOT NULL AS complete,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS x, (rank() OVER by_b + count(*) OVER by_b) / 2 AS y
    FROM cells AS a
    JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.place < b.place
    WINDOW pair AS (PARTITION BY a.place, b.place, a.value + b.value IS NULL),
           by_a AS (pair ORDER BY a.value), by_b AS (pair ORDER BY b.value)
)
SELECT column_a, column_b, count(*) FILTER (complete) AS pair_rows,
       nullif(corr(x, y) FILTER (complete), 'nan') AS correlation
FROM ranked
GROUP BY ALL
