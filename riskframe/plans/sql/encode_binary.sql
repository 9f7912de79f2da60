WITH cells AS (
    SELECT sk_id_curr, column_name, category
    FROM application_train UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (contract_type, income_type, education, occupation, employer_name))
), coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(category, 'Unknown')) - 1 AS code
    FROM cells
), sized AS (
    SELECT *, max(code) OVER (PARTITION BY column_name) AS largest FROM coded
)
SELECT sk_id_curr, if(largest = 0, column_name, column_name || '_bit' || place) AS feature,
       ((code >> place) & 1)::INTEGER AS bit_value
FROM (SELECT *, unnest(range(length(bin(largest)))) AS place FROM sized)
