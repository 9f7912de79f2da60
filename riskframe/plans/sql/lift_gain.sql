WITH scored AS (
    FROM score_log WHERE y_true IN (0, 1) AND y_score BETWEEN 0 AND 1 AND isfinite(y_score)
), placed AS (
    SELECT *, greatest(1, ceil(10 * (row_number() OVER (PARTITION BY model_name ORDER BY y_score DESC, score_id) - 1)
                               / greatest(count(*) OVER (PARTITION BY model_name) - 1, 1))) AS decile
    FROM scored
)
SELECT model_name, bin::INTEGER AS bin, count(*) FILTER (decile = bin) AS row_count,
       count(*) FILTER (decile = bin AND y_true = 1) AS positives,
       positives / greatest(row_count, 1) AS rate, avg(y_true) AS baseline_rate,
       coalesce(rate / nullif(baseline_rate, 0), 0) AS lift,
       count(*) FILTER (decile <= bin) AS cumulative_records,
       count(*) FILTER (decile <= bin AND y_true = 1) AS cumulative_positives,
       cumulative_records / count(*) AS cumulative_pct,
       cumulative_positives / greatest(sum(y_true), 1) AS cumulative_capture_rate,
       coalesce(cumulative_positives / cumulative_records / nullif(baseline_rate, 0), 0) AS cumulative_lift,
       if(sum(y_true) = 0, 0, least(1, cumulative_records / sum(y_true))) AS perfect_capture_rate
FROM placed, range(1, 11) AS bins(bin)
GROUP BY model_name, bin
