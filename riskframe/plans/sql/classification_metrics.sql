WITH measured AS (
    SELECT model_name,
           count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
           count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
           count(*) FILTER (y_true = 0 AND NOT y_pred = 1) AS tn,
           count(*) FILTER (y_true = 1 AND NOT y_pred = 1) AS fn,
           (tp + tn) / count(*) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall,
           tn / greatest(tn + fp, 1) AS specificity,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM score_log
    WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
    GROUP BY model_name
)
FROM measured
