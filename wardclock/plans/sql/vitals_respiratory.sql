-- Hourly medians of the panel 'respiratory'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'respiratory')
ON feature IN (resp, etco2, fio2)
USING median(clean_value) GROUP BY stay_id, hour
