WITH numbers AS (
    SELECT row_number() OVER () AS row_id,
           if(isfinite(COLUMNS('^(amt_|cnt_|sk_dpd)')), COLUMNS('^(amt_|cnt_|sk_dpd)'), NULL)
    FROM credit_card_balance
), places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE credit_card_balance)
), cells AS MATERIALIZED (
    FROM (FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
    JOIN places USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells AS a
JOIN cells AS b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY ALL
