WITH cells AS (
    SELECT sk_id_curr, column_name, category
    FROM application_train UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (contract_type, income_type, education, occupation, employer_name))
), coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(category, 'Unknown')) - 1 AS code
    FROM cells
)
PIVOT coded
ON column_name IN ('contract_type', 'income_type', 'education', 'occupation', 'employer_name')
USING first(code)
GROUP BY sk_id_curr
