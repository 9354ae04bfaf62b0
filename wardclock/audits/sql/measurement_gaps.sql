-- The time between consecutive valid readings, per feature.
-- uses: panel_readings
WITH gaps AS (
    SELECT stay_id, feature,
           date_sub('microsecond', lag(charttime) OVER (PARTITION BY stay_id, feature ORDER BY charttime), charttime)
               / 6e7 AS gap
    FROM panel_readings
    WHERE clean_value IS NOT NULL
)
SELECT feature, count(*) AS gap_count, count(DISTINCT stay_id) AS stay_count, median(gap) AS median_minutes,
       quantile_cont(gap, 0.9) AS p90_minutes, max(gap) AS max_minutes, count(*) FILTER (gap > 60) AS gaps_over_hour
FROM gaps
WHERE gap > 0
GROUP BY ALL
