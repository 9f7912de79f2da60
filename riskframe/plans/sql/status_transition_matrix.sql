WITH pairs AS (
    SELECT status AS actual, lag(status) OVER (PARTITION BY sk_id_bureau ORDER BY months_balance, status) AS predicted
    FROM bureau_balance
    WHERE months_balance IS NOT NULL AND status IS NOT NULL
    QUALIFY predicted IS NOT NULL
), states AS (
    SELECT list(state) AS known FROM (SELECT actual AS state FROM pairs UNION SELECT predicted FROM pairs)
), cells AS (
    SELECT actual, predicted, count(pairs.actual) AS row_count
    FROM (SELECT actual, unnest(known) AS predicted FROM (SELECT unnest(known) AS actual, known FROM states))
    LEFT JOIN pairs USING (actual, predicted)
    GROUP BY ALL
)
SELECT *,
       coalesce(row_count / nullif(sum(row_count) OVER (PARTITION BY actual), 0), 0) AS share_of_actual,
       coalesce(row_count / nullif(sum(row_count) OVER (PARTITION BY predicted), 0), 0) AS share_of_predicted,
       row_count / sum(row_count) OVER () AS share_of_all
FROM cells
