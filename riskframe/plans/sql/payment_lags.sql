WITH numbers AS (
    SELECT sk_id_prev,
           if(isfinite(COLUMNS('^(days_|amt_payment)')), COLUMNS('^(days_|amt_payment)'), NULL)
    FROM installments_payments
), ordered AS (
    SELECT *, if(sk_id_prev IS NULL, NULL, amt_payment) AS own,
           row_number() OVER (ORDER BY days_instalment, days_entry_payment, amt_payment) AS place
    FROM numbers
), filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY sk_id_prev ORDER BY place) AS carried FROM ordered
)
SELECT * EXCLUDE (own, place, carried),
       lag(own, 1) OVER series AS amt_payment_lag_1,
       own - lag(own, 1) OVER series AS amt_payment_diff_1,
       carried / nullif(lag(carried, 1) OVER series, 0) - 1 AS amt_payment_pct_change_1,
       lead(own, 1) OVER series AS amt_payment_lag_m1,
       own - lead(own, 1) OVER series AS amt_payment_diff_m1,
       carried / nullif(lead(carried, 1) OVER series, 0) - 1 AS amt_payment_pct_change_m1
FROM filled
WINDOW series AS (PARTITION BY sk_id_prev ORDER BY place)
