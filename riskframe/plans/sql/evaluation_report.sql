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
), bins AS (
    SELECT model_name, len([edge FOR edge IN range(1, 10) IF y_score >= edge * 0.1::DOUBLE])::INTEGER AS bin_idx,
           count(*) AS row_count, avg(y_score) AS avg_confidence, avg(y_true) AS accuracy,
           abs(avg_confidence - accuracy) AS error
    FROM scored
    GROUP BY model_name, bin_idx
), ranked AS (
    SELECT *, least(greatest(y_score, 2 ^ (-52)), 1 - 2 ^ (-52)) AS clipped,
           rank() OVER (PARTITION BY model_name ORDER BY y_score)
               + (count(*) OVER (PARTITION BY model_name, y_score) - 1) / 2 AS mid_rank
    FROM scored
), by_row AS (
    SELECT model_name,
           count(*) FILTER (y_true = 1 AND y_score >= 0.5) AS tp,
           count(*) FILTER (y_true = 0 AND y_score >= 0.5) AS fp,
           count(*) FILTER (y_true = 0 AND NOT y_score >= 0.5) AS tn,
           count(*) FILTER (y_true = 1 AND NOT y_score >= 0.5) AS fn,
           (tp + tn) / count(*) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall,
           tn / greatest(tn + fp, 1) AS specificity,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           (sum(y_true * mid_rank) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
           2 * roc_auc - 1 AS gini,
           avg(-ln(if(y_true = 1, clipped, 1 - clipped))) AS log_loss,
           avg((y_score - y_true) ^ 2) AS brier_score
    FROM ranked
    GROUP BY model_name
), by_level AS (
    SELECT model_name, sum(bad / all_bad * bad_above / (bad_above + good_above)) AS avg_precision,
           max(ks) FILTER (is_peak) AS ks_statistic, max(threshold) FILTER (is_peak) AS ks_threshold
    FROM gaps
    GROUP BY model_name
)
FROM by_row
LEFT JOIN by_level USING (model_name)
JOIN (SELECT model_name, sum(row_count * error) / sum(row_count) AS ece FROM bins GROUP BY ALL) USING (model_name)
