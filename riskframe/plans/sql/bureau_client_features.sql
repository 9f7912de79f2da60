WITH credits AS (
    SELECT sk_id_curr, sk_id_bureau,
           if(isfinite(COLUMNS('^(days|amt|cnt|credit_day)_')), COLUMNS('^(days|amt|cnt|credit_day)_'), NULL)
    FROM bureau
), balances AS (
    SELECT sk_id_bureau, min(months_balance) AS bb_months_balance_min, max(months_balance) AS bb_months_balance_max,
           avg(months_balance) AS bb_months_balance_mean, coalesce(sum(months_balance), 0) AS bb_months_balance_sum,
           count(*) AS bb_months_balance_size, count(*) FILTER (status = 'C') AS bb_closed_count,
           count(*) FILTER (status = '0') AS bb_status_0,
           count(*) FILTER (status = '1') AS bb_status_1,
           count(*) FILTER (status = '2') AS bb_status_2,
           count(*) FILTER (status = '3') AS bb_status_3,
           count(*) FILTER (status = '4') AS bb_status_4,
           count(*) FILTER (status = '5') AS bb_status_5,
           count(*) FILTER (status = 'C') AS bb_status_c,
           count(*) FILTER (status = 'X') AS bb_status_x
    FROM bureau_balance
    GROUP BY sk_id_bureau
), clients AS (
    SELECT sk_id_curr,
           avg(COLUMNS('^bb_.*')) AS '\0_mean',
           max(COLUMNS('^bb_.*'))::DOUBLE AS '\0_max',
           coalesce(sum(COLUMNS('^bb_.*')), 0)::DOUBLE AS '\0_sum',
           count(*)::DOUBLE AS bureau_count,
           avg(COLUMNS('^(days|amt|credit_day)_.*')) AS 'bureau_\0_mean',
           min(COLUMNS('^days_(credit|credit_enddate|closed)$')) AS 'bureau_\0_min',
           max(COLUMNS('^days_(credit|credit_enddate|closed)$')) AS 'bureau_\0_max',
           max(COLUMNS('^(credit_day_overdue|amt_annuity|amt_credit_sum|amt_credit_sum_debt)$')) AS 'bureau_\0_max',
           coalesce(sum(COLUMNS('^(amt_credit_sum(_debt|_limit)?|cnt_credit_prolong)$')), 0) AS 'bureau_\0_sum',
           var_samp(days_credit) AS bureau_days_credit_var
    FROM credits
    LEFT JOIN balances USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
FROM clients UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
