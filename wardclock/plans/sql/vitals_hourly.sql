-- Hourly medians of all vital signs.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE linksto = 'chartevents')
ON feature IN (hr, o2sat, temp, sbp, dbp, "map", resp, etco2, fio2)
USING median(clean_value) GROUP BY stay_id, hour
