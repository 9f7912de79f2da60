WITH numbers AS (
    SELECT sk_id_prev,
           if(isfinite(COLUMNS('^(num|days|amt)_')), COLUMNS('^(num|days|amt)_'), NULL)
    FROM installments_payments
), payments AS (
    SELECT *, amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
           days_entry_payment - days_instalment AS days_late
    FROM numbers
    WHERE sk_id_prev IS NOT NULL
), loans AS (
    SELECT sk_id_prev, count(*) AS payment_rows,
           count(DISTINCT num_instalment_version) AS inst_num_instalment_version_nunique,
           max(num_instalment_number) AS inst_num_instalment_number_max,
           min(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_min',
           max(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_max',
           avg(COLUMNS('^(days|amt|payment)_.*')) AS 'inst_\0_mean',
           coalesce(sum(COLUMNS('^(amt_.*|days_late)')), 0) AS 'inst_\0_sum'
    FROM payments
    GROUP BY sk_id_prev
), applications AS (
    SELECT sk_id_curr, sk_id_prev, name_contract_status,
           if(isfinite(COLUMNS('^(amt|hour|days|cnt|extra)_')), COLUMNS('^(amt|hour|days|cnt|extra)_'), NULL)
    FROM previous_application
), clients AS (
    SELECT sk_id_curr,
           avg(COLUMNS('^inst_.*')) AS '\0_mean',
           max(COLUMNS('^inst_.*'))::DOUBLE AS '\0_max',
           coalesce(sum(COLUMNS('^inst_.*')), 0)::DOUBLE AS '\0_sum',
           count(*)::DOUBLE AS prev_app_count,
           count(*) FILTER (name_contract_status = 'Approved') / count(*) AS prev_approval_rate,
           min(COLUMNS('^(amt|hour|days|cnt|extra)_.*')) AS 'prev_\0_min',
           max(COLUMNS('^(amt|hour|days|cnt|extra)_.*')) AS 'prev_\0_max',
           avg(COLUMNS('^(amt|hour|days|cnt|extra)_.*')) AS 'prev_\0_mean',
           coalesce(sum(COLUMNS('^(amt_credit|cnt_payment)$')), 0) AS 'prev_\0_sum'
    FROM applications
    LEFT JOIN loans USING (sk_id_prev)
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
FROM clients UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
