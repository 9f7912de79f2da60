WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), ranked AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start,
           (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank,
           sum(y_true) OVER ascending / nullif(sum(y_true) OVER whole, 0)
               - sum(1 - y_true) OVER ascending / nullif(sum(1 - y_true) OVER whole, 0) AS gap
    FROM scored
    WHERE scored_at IS NOT NULL
    WINDOW whole AS (PARTITION BY model_name, date_trunc('month', scored_at)), ascending AS (whole ORDER BY y_score)
)
SELECT model_name, month_start, count(*) AS row_count, count(*) FILTER (y_true = 1) AS positives,
       avg(y_score) AS mean_score, avg((y_score - y_true) ^ 2) AS brier_score,
       (sum(y_true * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * (row_count - positives), 0) AS roc_auc,
       2 * roc_auc - 1 AS gini, max(abs(gap)) AS ks_abs
FROM ranked
GROUP BY model_name, month_start
