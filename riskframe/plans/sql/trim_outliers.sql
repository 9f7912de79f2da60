WITH numbers AS (
    SELECT sk_id_curr, target,
           if(isfinite(COLUMNS('^amt_')), COLUMNS('^amt_'), NULL)
    FROM application_train
), checked AS (
    SELECT *, COLUMNS('^amt_(.*)') BETWEEN quantile_cont(COLUMNS('^amt_(.*)'), 0.05) OVER ()
                                       AND quantile_cont(COLUMNS('^amt_(.*)'), 0.95) OVER () AS 'inside_\1'
    FROM numbers
)
SELECT sk_id_curr, target, COLUMNS('^amt_')
FROM checked
WHERE COLUMNS('^inside_') IS NOT FALSE
