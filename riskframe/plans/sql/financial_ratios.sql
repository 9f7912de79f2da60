WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt)_')), COLUMNS('^(amt|cnt)_'), NULL)
    FROM application_train
)
SELECT sk_id_curr,
       amt_credit / nullif(amt_income_total, 0) AS ratio_debt_income,
       amt_annuity / nullif(amt_income_total, 0) AS ratio_annuity_income,
       amt_credit / nullif(amt_goods_price, 0) AS ratio_credit_goods,
       amt_annuity / nullif(amt_credit, 0) AS ratio_payment_credit,
       amt_income_total / nullif(cnt_fam_members, 0) AS income_per_family_member,
       amt_credit / nullif(cnt_fam_members, 0) AS credit_per_family_member,
       amt_credit / nullif(amt_income_total / 12, 0) AS months_income_for_credit,
       amt_credit / nullif(amt_annuity, 0) AS loan_duration_months
FROM numbers
