-- Hourly medians of all laboratory features.
-- uses: panel_readings
PIVOT (SELECT * FROM panel_readings WHERE linksto = 'labevents')
ON feature IN (
    baseexcess, hco3, ph, paco2, sao2, ast, bun, alkalinephos, calcium, chloride, creatinine,
    bilirubin_direct, glucose, lactate, magnesium, phosphate, potassium, bilirubin_total, troponini, hct,
    hgb, ptt, wbc, fibrinogen, platelets
)
USING median(clean_value) GROUP BY stay_id, hour
