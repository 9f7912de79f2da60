WITH numbers AS (
    SELECT sk_id_curr, sk_id_prev, months_balance,
           if(isfinite(COLUMNS('^(amt_|cnt_|sk_dpd)')), COLUMNS('^(amt_|cnt_|sk_dpd)'), NULL)
    FROM credit_card_balance
), statements AS (
    SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS utilization,
           amt_payment_current / nullif(amt_total_receivable, 0) AS repaid,
           bool_or(sk_id_prev IS NULL) OVER (PARTITION BY sk_id_curr) AS has_unknown_card
    FROM numbers
), cards AS (
    SELECT sk_id_curr, any_value(has_unknown_card) AS has_unknown_card, count(*) AS cc_months_balance_size,
           min(COLUMNS('^(months|amt|cnt)_.*')) AS 'cc_\0_min',
           max(COLUMNS('^(months_|amt_|cnt_|sk_dpd).*')) AS 'cc_\0_max',
           avg(COLUMNS('^(months_|amt_|cnt_|sk_dpd).*')) AS 'cc_\0_mean',
           coalesce(sum(COLUMNS('^(amt_(bal|draw|pay|rec|total)|cnt_|sk_dpd).*')), 0) AS 'cc_\0_sum',
           avg(utilization) AS cc_credit_utilization_mean, max(utilization) AS cc_credit_utilization_max,
           avg(repaid) AS cc_payment_ratio_mean, min(repaid) AS cc_payment_ratio_min
    FROM statements
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev
), clients AS (
    SELECT sk_id_curr,
           avg(COLUMNS('^cc_.*')) AS '\0_mean',
           max(COLUMNS('^cc_.*'))::DOUBLE AS '\0_max',
           coalesce(sum(COLUMNS('^cc_.*')), 0)::DOUBLE AS '\0_sum',
           count(*) + any_value(has_unknown_card)::DOUBLE AS cc_count
    FROM cards
    GROUP BY sk_id_curr
)
FROM clients UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
