SELECT sk_id_curr, target, count(*) OVER (PARTITION BY target) AS class_rows,
       count(*) OVER () / (count(DISTINCT target) OVER () * class_rows) AS balanced_weight,
       if(target = 1, 5, 1)::DOUBLE AS custom_weight
FROM application_train
