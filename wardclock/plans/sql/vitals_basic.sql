-- Hourly medians of the panel 'basic'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'basic')
ON feature IN (hr, o2sat, temp)
USING median(clean_value) GROUP BY stay_id, hour
