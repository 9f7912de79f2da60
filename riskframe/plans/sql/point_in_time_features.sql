WITH applications AS (
    SELECT sk_id_prev, sk_id_curr, name_contract_status, if(isfinite(days_decision), days_decision, NULL) AS day
    FROM previous_application
), payments AS (
    SELECT sk_id_prev, if(isfinite(COLUMNS('^(days|amt)_')), COLUMNS('^(days|amt)_'), NULL) FROM installments_payments
), earlier AS (
    SELECT now.sk_id_prev, now.day, past.sk_id_prev AS loan, past.name_contract_status AS status
    FROM applications now JOIN applications past ON past.sk_id_curr = now.sk_id_curr AND past.day < now.day
), decisions AS (
    SELECT sk_id_prev, count(*) AS decided, count(*) FILTER (status = 'Approved') AS approved FROM earlier GROUP BY 1
), credits AS (
    SELECT sk_id_prev, count(*) AS credits, sum(amt_credit_sum) FILTER (isfinite(amt_credit_sum)) AS granted
    FROM applications JOIN bureau USING (sk_id_curr) WHERE isfinite(days_credit) AND days_credit < day GROUP BY 1
), loans AS (
    SELECT earlier.sk_id_prev, count(*) AS n, sum(amt_instalment) AS owed, sum(amt_payment) AS paid,
        max(days_entry_payment - days_instalment) AS worst, avg(days_entry_payment - days_instalment) AS usual
    FROM earlier JOIN payments ON payments.sk_id_prev = loan AND coalesce(days_entry_payment, days_instalment) < day
    GROUP BY earlier.sk_id_prev, loan
), clients AS (
    SELECT sk_id_prev, sum(n)::BIGINT AS n, sum(owed) AS owed, sum(paid) AS paid, max(worst) AS worst, avg(usual) AS usual
    FROM loans GROUP BY 1
)
SELECT sk_id_prev, sk_id_curr, day AS days_decision,
    coalesce(decided, 0) AS prev_app_count, approved / decided AS prev_approval_rate,
    coalesce(credits, 0) AS bureau_count, coalesce(granted, 0) AS bureau_amt_credit_sum_sum,
    coalesce(n, 0) AS payment_rows, coalesce(owed, 0) AS inst_amt_instalment_sum_sum,
    coalesce(paid, 0) AS inst_amt_payment_sum_sum, worst AS inst_days_late_max_max, usual AS inst_days_late_mean_mean
FROM applications LEFT JOIN decisions USING (sk_id_prev) LEFT JOIN credits USING (sk_id_prev)
LEFT JOIN clients USING (sk_id_prev)
