WITH cells AS (
    SELECT 'bureau' AS source_table, sk_id_curr, column_name, held
    FROM bureau UNPIVOT INCLUDE NULLS (held FOR column_name IN (credit_active, credit_type))
    WHERE sk_id_curr IS NOT NULL
    UNION ALL
    SELECT 'previous_application', sk_id_curr, column_name, held
    FROM previous_application
        UNPIVOT INCLUDE NULLS (held FOR column_name IN (name_contract_status, product_type, sales_channel))
    WHERE sk_id_curr IS NOT NULL
)
SELECT source_table, sk_id_curr, column_name, category,
       if(count(held) = 0, NULL, count(*) FILTER (held = category)) AS row_count
FROM cells
JOIN (SELECT DISTINCT source_table, column_name, held AS category FROM cells WHERE held IS NOT NULL)
    USING (source_table, column_name)
GROUP BY source_table, sk_id_curr, column_name, category
