WITH numbers AS (
    SELECT sk_id_curr, sk_id_prev, months_balance, name_contract_status,
           if(isfinite(COLUMNS('^(cnt_|sk_dpd)')), COLUMNS('^(cnt_|sk_dpd)'), NULL)
    FROM pos_cash_balance
), loans AS (
    SELECT sk_id_curr, bool_or(name_contract_status = 'Completed') AS completed,
           count(*) AS pos_months_balance_size,
           min(COLUMNS('^(months_|cnt_).*')) AS 'pos_\0_min',
           max(COLUMNS('^(months_|cnt_|sk_dpd).*')) AS 'pos_\0_max',
           avg(COLUMNS('^(months_|cnt_|sk_dpd).*')) AS 'pos_\0_mean',
           coalesce(sum(COLUMNS('^sk_dpd.*')), 0) AS 'pos_\0_sum'
    FROM numbers
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev
), clients AS (
    SELECT sk_id_curr,
           avg(COLUMNS('^pos_.*')) AS '\0_mean',
           max(COLUMNS('^pos_.*'))::DOUBLE AS '\0_max',
           coalesce(sum(COLUMNS('^pos_.*')), 0)::DOUBLE AS '\0_sum',
           nullif(count(*) FILTER (completed), 0) / count(*) AS pos_completion_ratio
    FROM loans
    GROUP BY sk_id_curr
)
FROM clients
