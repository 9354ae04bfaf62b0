-- Hourly medians of the panel 'hematology'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'hematology')
ON feature IN (hct, hgb, ptt, wbc, fibrinogen, platelets)
USING median(clean_value) GROUP BY stay_id, hour
