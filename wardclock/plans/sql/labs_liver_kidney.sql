-- Hourly medians of the panel 'liver_kidney'.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE panel = 'liver_kidney')
ON feature IN (sao2, ast, bun, alkalinephos, calcium)
USING median(clean_value) GROUP BY stay_id, hour
