-- The last valid reading of every feature in the day before each onset.
-- uses: panel_readings, sepsis_onsets
WITH latest AS (
    SELECT stay_id, feature, charttime, median(clean_value) AS reading
    FROM panel_readings JOIN sepsis_onsets USING (stay_id)
    WHERE clean_value IS NOT NULL AND charttime BETWEEN sepsis_time - INTERVAL 24 HOUR AND sepsis_time
    GROUP BY stay_id, feature, charttime
    QUALIFY charttime = max(charttime) OVER (PARTITION BY stay_id, feature)
), wanted AS (
    SELECT stay_id, sepsis_time, unnest((SELECT list(DISTINCT feature) FROM feature_rules)) AS feature
    FROM sepsis_onsets
)
SELECT stay_id, feature, charttime, reading, date_sub('microsecond', charttime, sepsis_time) / 6e7 AS age_minutes
FROM wanted LEFT JOIN latest USING (stay_id, feature)
