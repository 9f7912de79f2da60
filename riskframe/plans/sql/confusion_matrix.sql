SELECT model_name, actual, predicted, count(*) FILTER (y_true = actual AND y_pred = predicted) AS row_count,
       row_count / greatest(sum(row_count) OVER (PARTITION BY model_name, actual), 1) AS share_of_actual,
       row_count / greatest(sum(row_count) OVER (PARTITION BY model_name, predicted), 1) AS share_of_predicted,
       row_count / count(*) AS share_of_all
FROM score_log, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
WHERE y_true IN (0, 1) AND y_pred IN (0, 1)
GROUP BY model_name, actual, predicted
