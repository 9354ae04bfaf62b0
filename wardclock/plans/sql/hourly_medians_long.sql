-- Count, median and range per stay, hour and feature.
-- uses: panel_readings
SELECT stay_id, hour, feature, count(*) AS readings, count(clean_value) AS valid_readings,
       median(clean_value) AS median_value, min(clean_value) AS min_value, max(clean_value) AS max_value
FROM panel_readings
GROUP BY ALL
