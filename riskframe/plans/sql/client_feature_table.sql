WITH applications AS (
    SELECT 'application_train' AS source_table, * FROM application_train
    UNION ALL BY NAME
    SELECT 'application_test' AS source_table, * FROM application_test
), credits AS (
    SELECT sk_id_curr, count(*) AS bureau_count,
           coalesce(sum(amt_credit_sum_debt) FILTER (isfinite(amt_credit_sum_debt)), 0)
               AS bureau_amt_credit_sum_debt_sum,
           coalesce(sum(closed), 0)::DOUBLE AS bb_closed_count_sum
    FROM bureau
    LEFT JOIN (SELECT sk_id_bureau, count(*) AS closed FROM bureau_balance WHERE status = 'C' GROUP BY ALL)
        USING (sk_id_bureau)
    GROUP BY sk_id_curr
), lateness AS (
    SELECT sk_id_prev, avg(days) FILTER (isfinite(days)) AS days
    FROM (SELECT sk_id_prev, days_entry_payment - days_instalment AS days FROM installments_payments)
    GROUP BY sk_id_prev
), loans AS (
    SELECT sk_id_curr, count(*) AS prev_app_count,
           count(*) FILTER (name_contract_status = 'Approved') / count(*) AS prev_approval_rate,
           avg(days) AS inst_days_late_mean_mean
    FROM previous_application
    LEFT JOIN lateness USING (sk_id_prev)
    GROUP BY sk_id_curr
), store_loans AS (
    SELECT sk_id_curr, avg(overdue) AS pos_sk_dpd_mean_mean
    FROM (SELECT sk_id_curr, avg(sk_dpd) AS overdue
          FROM pos_cash_balance
          WHERE sk_id_prev IS NOT NULL AND isfinite(sk_dpd)
          GROUP BY sk_id_curr, sk_id_prev)
    GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr, avg(used) AS cc_credit_utilization_mean_mean
    FROM (SELECT sk_id_curr, avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS used
          FROM credit_card_balance
          WHERE sk_id_prev IS NOT NULL AND isfinite(amt_balance) AND isfinite(amt_credit_limit_actual)
          GROUP BY sk_id_curr, sk_id_prev)
    GROUP BY sk_id_curr
)
SELECT source_table, sk_id_curr, target,
       if(isfinite(amt_credit) AND isfinite(amt_income_total), amt_credit / nullif(amt_income_total, 0), NULL)
           AS ratio_debt_income,
       COLUMNS('^(bureau|bb|prev|inst|pos|cc)_')
FROM applications
LEFT JOIN credits USING (sk_id_curr)
LEFT JOIN loans USING (sk_id_curr)
LEFT JOIN store_loans USING (sk_id_curr)
LEFT JOIN cards USING (sk_id_curr)
