-- Hourly medians of the panel 'blood_gas'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'blood_gas')
ON feature IN (baseexcess, hco3, ph, paco2)
USING median(clean_value) GROUP BY stay_id, hour
