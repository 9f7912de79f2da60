WITH numbers AS (
    SELECT sk_id_bureau,
           if(isfinite(COLUMNS('^(days|amt|cnt|credit_day)_')), COLUMNS('^(days|amt|cnt|credit_day)_'), NULL)
    FROM bureau
), by_median AS (
    SELECT sk_id_bureau, credit_day_overdue AS days, amt_credit_sum_overdue AS amount,
           if(count(COLUMNS(* EXCLUDE sk_id_bureau)) OVER () = 0, NULL,
              if(COLUMNS(* EXCLUDE sk_id_bureau) > median(COLUMNS(* EXCLUDE sk_id_bureau)) OVER (), 1, 0)
           ) AS '\0_binary'
    FROM numbers
)
SELECT * EXCLUDE (days, amount) REPLACE (
           if(credit_day_overdue_binary IS NULL, NULL, if(days > 30, 1, 0)) AS credit_day_overdue_binary,
           if(amt_credit_sum_overdue_binary IS NULL, NULL, if(amount > 1000, 1, 0))
               AS amt_credit_sum_overdue_binary)
FROM by_median
