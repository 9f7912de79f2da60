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
), scaled AS (
    SELECT sk_id_curr, column_name,
           (value - avg(value) OVER whole) / coalesce(nullif(stddev_pop(value) OVER whole, 0), 1) AS value
    FROM clipped
    WINDOW whole AS (PARTITION BY column_name)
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
), levels AS (
    SELECT DISTINCT column_name, merged AS level
    FROM grouped
    QUALIFY merged > min(merged) OVER (PARTITION BY column_name)
)
SELECT sk_id_curr, column_name AS feature, value AS feature_value FROM scaled
UNION ALL
SELECT sk_id_curr, column_name || '_binary', if(value > median(value) OVER (PARTITION BY column_name), 1, 0)
FROM scaled
WHERE value IS NOT NULL
UNION ALL
SELECT sk_id_curr, column_name || '_' || level, if(merged = level, 1, 0)
FROM grouped
JOIN levels USING (column_name)
