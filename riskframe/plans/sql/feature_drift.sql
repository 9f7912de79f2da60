WITH expected AS (
    SELECT feature, value
    FROM application_train UNPIVOT (value FOR feature IN (COLUMNS('^(amt|cnt|days|ext|car|has)_')))
    WHERE isfinite(value)
), actual AS (
    SELECT feature, value
    FROM application_test UNPIVOT (value FOR feature IN (COLUMNS('^(amt|cnt|days|ext|car|has)_')))
    WHERE isfinite(value)
), quantiles AS (
    SELECT *, list_sort(list_distinct([
               sorted[last * k // 10 + 1] + last * k % 10 / 10
                   * (sorted[least(last * k // 10 + 1, last) + 1] - sorted[last * k // 10 + 1])
               FOR k IN range(11)])) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted, count(*) - 1 AS last FROM expected GROUP BY ALL)
), bins AS (
    SELECT feature, bin::INTEGER AS bin, edges[bin] AS min_value, edges[bin + 1] AS max_value,
           if(bin + 1 = len(edges), nextafter(max_value, 'inf'), max_value) AS beyond,
           len([x FOR x IN sorted IF x >= min_value AND x < beyond]) AS expected_count, len(sorted) AS expected_rows
    FROM (SELECT *, if(len(cuts) >= 3, cuts,
                       [cuts[1] + k * ((cuts[-1] - cuts[1]) / 10) FOR k IN range(10)] || [cuts[-1]]) AS edges
          FROM quantiles), range(1, len(edges)) AS numbers(bin)
), compared AS (
    SELECT bins.*, count(*) AS actual_rows,
           count(*) FILTER (value >= min_value AND value < beyond) AS actual_count
    FROM bins
    JOIN actual USING (feature)
    GROUP BY ALL
), terms AS (
    SELECT *, if(expected_count = 0, 0.0001, expected_count / expected_rows) AS expected_pct,
           if(actual_count = 0, 0.0001, actual_count / actual_rows) AS actual_pct,
           (actual_pct - expected_pct) * ln(actual_pct / expected_pct) AS psi,
           sum(psi) OVER whole AS total_psi, count(*) OVER whole::INTEGER AS bin_count,
           (actual_rows - sum(actual_count) OVER whole)::BIGINT AS out_of_range
    FROM compared
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, expected_rows, actual_rows, bin_count, out_of_range, total_psi AS psi,
       CASE WHEN total_psi < 0.1 THEN 'No significant change'
            WHEN total_psi < 0.25 THEN 'Moderate change - requires investigation'
            ELSE 'Significant change - immediate action required' END AS interpretation
FROM terms
WHERE bin = 1
