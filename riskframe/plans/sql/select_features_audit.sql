WITH places AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE feature_matrix)
), cells AS (
    SELECT row_id, target, column_name AS feature, place, value
    FROM (FROM feature_matrix WHERE target IN (0, 1) AND isfinite(COLUMNS('^x_')))
        UNPIVOT (value FOR column_name IN (COLUMNS('^x_')))
    JOIN places USING (column_name)
), spread AS (
    SELECT feature, place, count(*) AS n, var_pop(value) AS variance, sum((value - class_mean) ^ 2) AS within,
           count(*) * var_pop(class_mean) AS explained
    FROM (SELECT *, avg(value) OVER (PARTITION BY feature, target) AS class_mean FROM cells)
    GROUP BY ALL
), varying AS (
    FROM cells SEMI JOIN (FROM spread WHERE variance > 0.01) USING (feature)
), repeating AS (
    SELECT b.feature
    FROM varying AS a
    JOIN varying AS b ON a.row_id = b.row_id AND a.place < b.place
    GROUP BY a.feature, b.feature
    HAVING abs(corr(a.value, b.value)) > 0.9
), ranked AS (
    SELECT feature, explained / nullif(within / (n - 2), 0) AS f_score,
           row_number() OVER (ORDER BY f_score DESC, place)::INTEGER AS score_rank,
           score_rank <= count(*) OVER () // 2 AS selected
    FROM spread
    WHERE variance > 0.01 AND feature NOT IN (FROM repeating)
)
SELECT feature, variance,
       CASE WHEN variance <= 0.01 THEN 'low_variance' WHEN selected IS NULL THEN 'high_correlation'
            WHEN selected THEN 'selected' ELSE 'low_score' END AS outcome,
       f_score, score_rank, round(100 * avg(if(selected, 0, 1)) OVER (), 2) AS reduction_percentage
FROM spread
LEFT JOIN ranked USING (feature)
