WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), measured AS (
    SELECT model_name, step::INTEGER AS step, 0.01::DOUBLE + step * 0.01::DOUBLE AS threshold,
           count(*) FILTER (y_true = 1 AND y_score >= 0.01::DOUBLE + step * 0.01::DOUBLE) AS tp,
           count(*) FILTER (y_true = 0 AND y_score >= 0.01::DOUBLE + step * 0.01::DOUBLE) AS fp,
           count(*) FILTER (y_true = 0 AND NOT y_score >= 0.01::DOUBLE + step * 0.01::DOUBLE) AS tn,
           count(*) FILTER (y_true = 1 AND NOT y_score >= 0.01::DOUBLE + step * 0.01::DOUBLE) AS fn,
           (tp + tn) / count(*) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall,
           tn / greatest(tn + fp, 1) AS specificity,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM scored, range(99) AS steps(step)
    GROUP BY model_name, step
)
SELECT model_name, metric, threshold, best_value
FROM measured UNPIVOT (best_value FOR metric IN (accuracy, precision, recall, specificity, f1))
QUALIFY row_number() OVER (PARTITION BY model_name, metric ORDER BY best_value DESC, threshold) = 1
