WITH declared AS (
    SELECT 'application_train' AS table_name, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL SELECT 'application_test', column_name, column_type FROM (DESCRIBE application_test)
    UNION ALL SELECT 'bureau', column_name, column_type FROM (DESCRIBE bureau)
    UNION ALL SELECT 'bureau_balance', column_name, column_type FROM (DESCRIBE bureau_balance)
    UNION ALL SELECT 'previous_application', column_name, column_type FROM (DESCRIBE previous_application)
    UNION ALL SELECT 'installments_payments', column_name, column_type FROM (DESCRIBE installments_payments)
    UNION ALL SELECT 'pos_cash_balance', column_name, column_type FROM (DESCRIBE pos_cash_balance)
    UNION ALL SELECT 'credit_card_balance', column_name, column_type FROM (DESCRIBE credit_card_balance)
), texts AS (
    SELECT 'application_train' AS table_name, COLUMNS(*)::VARCHAR FROM application_train
    UNION ALL BY NAME SELECT 'application_test' AS table_name, COLUMNS(*)::VARCHAR FROM application_test
    UNION ALL BY NAME SELECT 'bureau' AS table_name, COLUMNS(*)::VARCHAR FROM bureau
    UNION ALL BY NAME SELECT 'bureau_balance' AS table_name, COLUMNS(*)::VARCHAR FROM bureau_balance
    UNION ALL BY NAME SELECT 'previous_application' AS table_name, COLUMNS(*)::VARCHAR FROM previous_application
    UNION ALL BY NAME SELECT 'installments_payments' AS table_name, COLUMNS(*)::VARCHAR FROM installments_payments
    UNION ALL BY NAME SELECT 'pos_cash_balance' AS table_name, COLUMNS(*)::VARCHAR FROM pos_cash_balance
    UNION ALL BY NAME SELECT 'credit_card_balance' AS table_name, COLUMNS(*)::VARCHAR FROM credit_card_balance
), counted AS (
    SELECT table_name, column_name, column_type,
           count(cell) FILTER (column_type <> 'DOUBLE' OR isfinite(try_cast(cell AS DOUBLE))) AS filled
    FROM declared
    LEFT JOIN (UNPIVOT texts ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
        USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN starts_with(column_name, 'sk_id_') THEN 'id'
            WHEN column_name = 'target' THEN 'label'
            WHEN column_type IN ('DOUBLE', 'BIGINT', 'INTEGER') THEN 'numerical'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            ELSE 'other' END AS role,
       filled AS non_null_count
FROM counted
