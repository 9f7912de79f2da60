WITH numbers AS (
    SELECT sk_id_prev, sk_id_curr, months_balance,
           if(isfinite(COLUMNS('^(amt_|cnt_|sk_dpd)')), COLUMNS('^(amt_|cnt_|sk_dpd)'), NULL)
    FROM credit_card_balance
)
SELECT sk_id_prev, sk_id_curr, months_balance,
       coalesce(COLUMNS('^(amt_|cnt_|sk_dpd)'), median(COLUMNS('^(amt_|cnt_|sk_dpd)')) OVER ())
FROM numbers
