-- Each stay's first 24 hours, feature by feature.
-- uses: dataset_cells, icu_cohort
WITH first_day AS (
    SELECT stay_id, feature, hour, cell, max(cell) OVER (PARTITION BY stay_id, feature) AS peak
    FROM dataset_cells JOIN icu_cohort USING (stay_id)
    WHERE cell IS NOT NULL AND hour < icu_intime + INTERVAL 24 HOUR
)
SELECT stay_id, feature, count(*) AS value_count, arg_min(cell, hour) AS first_reading,
       arg_max(cell, hour) AS last_reading, min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value,
       min(hour) FILTER (peak - cell <= 1e-9) AS peak_hour
FROM first_day
GROUP BY ALL
