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
SELECT model_name, threshold, false AS end_point, bad_above / (bad_above + good_above) AS precision,
       bad_above / nullif(all_bad, 0) AS recall, all_bad / (all_bad + all_good) AS no_skill
FROM levels
UNION ALL
SELECT model_name, 1, true, 1, 0, avg(y_true) FROM scored GROUP BY model_name
