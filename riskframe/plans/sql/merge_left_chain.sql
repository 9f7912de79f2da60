WITH merged AS (
    SELECT payment.*, loan.name_contract_status,
           loan.amt_credit AS amt_credit_main, loan.amt_annuity AS amt_annuity_main,
           client.target, client.amt_credit AS amt_credit_secondary, client.amt_annuity AS amt_annuity_secondary
    FROM installments_payments AS payment
    LEFT JOIN previous_application AS loan
        ON payment.sk_id_prev IS NOT DISTINCT FROM loan.sk_id_prev
        AND payment.sk_id_curr IS NOT DISTINCT FROM loan.sk_id_curr
    LEFT JOIN application_train AS client ON payment.sk_id_curr IS NOT DISTINCT FROM client.sk_id_curr
)
SELECT sk_id_prev, sk_id_curr, name_contract_status, target,
       if(isfinite(COLUMNS('^(num|days|amt)_')), COLUMNS('^(num|days|amt)_'), NULL)
FROM merged
