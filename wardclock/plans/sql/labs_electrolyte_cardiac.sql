-- Hourly medians of the panel 'electrolyte_cardiac'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'electrolyte_cardiac')
ON feature IN (magnesium, phosphate, potassium, bilirubin_total, troponini)
USING median(clean_value) GROUP BY stay_id, hour
