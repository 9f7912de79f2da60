WITH numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL)
    FROM application_train
), filled AS (
    SELECT sk_id_curr, column_name, median(value) OVER (PARTITION BY column_name) AS middle,
           coalesce(value, middle) AS known
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
), clipped AS (
    SELECT *, quantile_cont(known, [0.05, 0.95]) OVER (PARTITION BY column_name) AS limits,
           least(greatest(known, limits[1]), limits[2]) AS value
    FROM filled
), cells AS (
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
), coded AS (
    SELECT *, coalesce(merged, 'Unknown') AS level,
           dense_rank() OVER (PARTITION BY column_name ORDER BY level) - 1 AS value
    FROM grouped
), scales AS (
    SELECT column_name, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM (SELECT column_name, value FROM clipped UNION ALL SELECT column_name, value FROM coded)
    GROUP BY column_name
), vocabularies AS (
    SELECT column_name, list(DISTINCT [category]) FILTER (NOT rare) AS frequent,
           bool_or(rare) AND NOT bool_and(rare) AS merges, list(DISTINCT level ORDER BY level) AS levels
    FROM coded
    GROUP BY column_name
), new_numbers AS (
    SELECT sk_id_curr,
           if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL)
    FROM application_test
), new_cells AS (
    SELECT sk_id_curr, column_name, category
    FROM application_test UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (contract_type, income_type, education, occupation, employer_name))
), treated AS (
    SELECT sk_id_curr, column_name,
           if(middle IS NULL, NULL, least(greatest(coalesce(value, middle), limits[1]), limits[2])) AS value
    FROM (FROM new_numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr)))))
    JOIN (SELECT DISTINCT column_name, middle, limits FROM clipped) USING (column_name)
    UNION ALL
    SELECT sk_id_curr, column_name, list_position(
               levels, if(merges AND NOT list_contains(frequent, [category]), 'Other', coalesce(category, 'Unknown'))
           ) - 1
    FROM new_cells
    JOIN vocabularies USING (column_name)
)
PIVOT (FROM treated JOIN scales USING (column_name))
ON column_name IN (
    'amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price', 'cnt_children', 'cnt_fam_members',
    'days_birth', 'days_employed', 'days_registration', 'ext_score_1', 'ext_score_2', 'ext_score_3',
    'car_age', 'has_mobile', 'contract_type', 'income_type', 'education', 'occupation', 'employer_name')
USING first((value - mean) / deviation)
GROUP BY sk_id_curr
