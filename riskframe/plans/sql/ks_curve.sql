WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), levels AS (
    SELECT model_name, y_score AS threshold, sum(y_true) AS bad, sum(1 - y_true) AS good,
           sum(bad) OVER above AS bad_above, sum(good) OVER above AS good_above,
           sum(bad) OVER model AS all_bad, sum(good) OVER model AS all_good
    FROM scored
    GROUP BY model_name, y_score
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY y_score DESC)
), gaps AS (
    SELECT *, bad_above / all_bad - good_above / all_good AS ks,
           row_number() OVER (
               PARTITION BY model_name ORDER BY abs(bad_above * all_good - good_above * all_bad) DESC, threshold DESC
           ) = 1 AS is_peak
    FROM levels
    WHERE all_bad > 0 AND all_good > 0
)
SELECT model_name, threshold, bad_above / all_bad AS cumulative_positive,
       good_above / all_good AS cumulative_negative, ks, is_peak,
       CASE WHEN is_peak AND ks = 0 THEN 1
            WHEN is_peak THEN 2 * list_sum([
                (-1) ^ (k - 1) * exp(-2 * (k * ks) ^ 2 * all_bad * all_good / (all_bad + all_good))
                FOR k IN range(1, 1000)])
       END AS p_value
FROM gaps
