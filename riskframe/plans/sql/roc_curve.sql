WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), levels AS (
    SELECT model_name, y_score AS threshold, sum(y_true) AS bad, sum(1 - y_true) AS good,
           sum(bad) OVER above AS bad_above, sum(good) OVER above AS good_above,
           sum(bad) OVER model AS all_bad, sum(good) OVER model AS all_good
    FROM scored
    GROUP BY model_name, y_score
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY y_score DESC)
)
SELECT model_name, threshold, good_above / nullif(all_good, 0) AS fpr, bad_above / nullif(all_bad, 0) AS tpr
FROM levels
WINDOW descending AS (PARTITION BY model_name ORDER BY threshold DESC)
QUALIFY row_number() OVER descending = 1 OR [bad, good] IS DISTINCT FROM lead([bad, good]) OVER descending
UNION ALL
SELECT DISTINCT model_name, 'inf'::DOUBLE, 0 / nullif(all_good, 0), 0 / nullif(all_bad, 0)
FROM levels
