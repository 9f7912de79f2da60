WITH credits AS (
    SELECT sk_id_curr, avg(days_credit) FILTER (isfinite(days_credit)) AS bureau_days_credit_mean
    FROM bureau
    GROUP BY sk_id_curr
), lateness AS (
    SELECT sk_id_prev, max(days) FILTER (isfinite(days)) AS days
    FROM (SELECT sk_id_prev, days_entry_payment - days_instalment AS days FROM installments_payments)
    GROUP BY sk_id_prev
), loans AS (
    SELECT sk_id_curr, count(*) AS prev_app_count,
           count(*) FILTER (name_contract_status = 'Approved') / count(*) AS prev_approval_rate,
           max(days) AS inst_days_late_max_max
    FROM previous_application
    LEFT JOIN lateness USING (sk_id_prev)
    GROUP BY sk_id_curr
), store_loans AS (
    SELECT sk_id_curr, max(overdue) AS pos_sk_dpd_max_max
    FROM (SELECT sk_id_curr, max(sk_dpd) AS overdue
          FROM pos_cash_balance
          WHERE sk_id_prev IS NOT NULL AND isfinite(sk_dpd)
          GROUP BY sk_id_curr, sk_id_prev)
    GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr, max(used) AS cc_credit_utilization_max_max
    FROM (SELECT sk_id_curr, max(amt_balance / nullif(amt_credit_limit_actual, 0)) AS used
          FROM credit_card_balance
          WHERE sk_id_prev IS NOT NULL AND isfinite(amt_balance) AND isfinite(amt_credit_limit_actual)
          GROUP BY sk_id_curr, sk_id_prev)
    GROUP BY sk_id_curr
), clients AS (
    SELECT target, COLUMNS('_(mean|rate|max)$')
    FROM application_train
    LEFT JOIN credits USING (sk_id_curr)
    LEFT JOIN loans USING (sk_id_curr)
    LEFT JOIN store_loans USING (sk_id_curr)
    LEFT JOIN cards USING (sk_id_curr)
    WHERE target IN (0, 1)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                  + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM clients UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE target)))
), measured AS (
    SELECT feature, count(value) AS applicants, count(value) FILTER (target = 1) AS positives,
           (sum(mid_rank) FILTER (target = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
               / nullif(positives * (applicants - positives), 0) AS roc_auc
    FROM ranked
    GROUP BY feature
)
SELECT *, 2 * roc_auc - 1 AS gini, row_number() OVER (ORDER BY abs(gini) DESC, feature)::INTEGER AS feature_rank
FROM measured
