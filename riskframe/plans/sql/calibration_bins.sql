WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), bins AS (
    SELECT model_name, len([edge FOR edge IN range(1, 10) IF y_score >= edge * 0.1::DOUBLE])::INTEGER AS bin_idx,
           count(*) AS row_count, avg(y_score) AS avg_confidence, avg(y_true) AS accuracy,
           abs(avg_confidence - accuracy) AS error
    FROM scored
    GROUP BY model_name, bin_idx
)
SELECT *, bin_idx * 0.1::DOUBLE AS min_prob, (bin_idx + 1) * 0.1::DOUBLE AS max_prob,
       row_count / sum(row_count) OVER model AS bin_share,
       sum(row_count * error) OVER model / sum(row_count) OVER model AS ece
FROM bins
WINDOW model AS (PARTITION BY model_name)
