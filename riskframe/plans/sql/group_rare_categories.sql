WITH cells AS (
    SELECT sk_id_curr, column_name, category
    FROM application_train UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (contract_type, income_type, education, occupation, employer_name))
), flagged AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY column_name, category)
                  < count(*) OVER (PARTITION BY column_name) AS rare
    FROM cells
), grouped AS (
    SELECT *, if(rare AND NOT bool_and(rare) OVER (PARTITION BY column_name), 'Other', category) AS merged
    FROM flagged
)
PIVOT grouped
ON column_name IN ('contract_type', 'income_type', 'education', 'occupation', 'employer_name')
USING first(merged)
GROUP BY sk_id_curr
