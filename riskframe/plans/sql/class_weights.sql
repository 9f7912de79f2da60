SELECT target, count(*) AS class_rows, sum(class_rows) OVER () / (count(*) OVER () * class_rows) AS balanced_weight
FROM application_train
GROUP BY target
