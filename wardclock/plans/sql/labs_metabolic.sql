-- Hourly medians of the panel 'metabolic'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'metabolic')
ON feature IN (chloride, creatinine, bilirubin_direct, glucose, lactate)
USING median(clean_value) GROUP BY stay_id, hour
