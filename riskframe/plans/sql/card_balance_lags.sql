WITH numbers AS (
    SELECT sk_id_prev, months_balance,
           if(isfinite(COLUMNS('^amt_balance')), COLUMNS('^amt_balance'), NULL)
    FROM credit_card_balance
), ordered AS (
    SELECT *, if(sk_id_prev IS NULL, NULL, amt_balance) AS own,
           row_number() OVER (ORDER BY months_balance, amt_balance) AS place
    FROM numbers
), filled AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY sk_id_prev ORDER BY place) AS carried FROM ordered
)
SELECT * EXCLUDE (own, place, carried),
       lag(own, 1) OVER series AS amt_balance_lag_1,
       own - lag(own, 1) OVER series AS amt_balance_diff_1,
       carried / nullif(lag(carried, 1) OVER series, 0) - 1 AS amt_balance_pct_change_1,
       lag(own, 3) OVER series AS amt_balance_lag_3,
       own - lag(own, 3) OVER series AS amt_balance_diff_3,
       carried / nullif(lag(carried, 3) OVER series, 0) - 1 AS amt_balance_pct_change_3,
       lag(own, 6) OVER series AS amt_balance_lag_6,
       own - lag(own, 6) OVER series AS amt_balance_diff_6,
       carried / nullif(lag(carried, 6) OVER series, 0) - 1 AS amt_balance_pct_change_6
FROM filled
WINDOW series AS (PARTITION BY sk_id_prev ORDER BY place)
