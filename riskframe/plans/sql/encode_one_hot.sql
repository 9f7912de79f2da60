WITH flags AS (
    SELECT sk_id_prev, column_name || '_' || category AS flag
    FROM previous_application
        UNPIVOT (category FOR column_name IN (name_contract_status, product_type, sales_channel))
    QUALIFY category > min(category) OVER (PARTITION BY column_name)
)
SELECT sk_id_prev, coalesce(list(flag ORDER BY flag) FILTER (flag IS NOT NULL), []) AS true_flags,
       (SELECT count(DISTINCT flag) FROM flags)::INTEGER AS flag_count
FROM previous_application
LEFT JOIN flags USING (sk_id_prev)
GROUP BY sk_id_prev
