-- Hourly medians of the panel 'pressure'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'pressure')
ON feature IN (sbp, "map", dbp)
USING median(clean_value) GROUP BY stay_id, hour
