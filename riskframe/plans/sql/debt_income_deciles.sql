WITH rated AS (
    SELECT sk_id_curr, target, amt_credit / amt_income_total AS ratio, avg(target) OVER () AS overall_rate,
           greatest(1, ceil(10 * (row_number() OVER (ORDER BY ratio DESC, sk_id_curr) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INTEGER AS bin
    FROM application_train
    WHERE target IN (0, 1) AND isfinite(amt_credit) AND isfinite(amt_income_total) AND amt_income_total <> 0
), debts AS (
    SELECT sk_id_curr, coalesce(sum(amt_credit_sum_debt) FILTER (isfinite(amt_credit_sum_debt)), 0) AS debt
    FROM bureau
    GROUP BY sk_id_curr
)
SELECT bin, count(*) AS applicants, count(*) FILTER (target = 1) AS positives, avg(target) AS bad_rate,
       coalesce(bad_rate / nullif(any_value(overall_rate), 0), 0) AS lift,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio, avg(debt) AS mean_bureau_debt
FROM rated
LEFT JOIN debts USING (sk_id_curr)
GROUP BY bin
