-- The dataset's hours of any stay, eligible or not, with medians and exposure but without a label.
-- uses: described_stays, stay_readings, stay_regimens
WITH inside AS (
    SELECT stay_id, hour, linksto, feature, clean_value
    FROM stay_readings JOIN described_stays USING (stay_id)
    WHERE hour >= icu_intime
), charted AS (
    SELECT stay_id, hour FROM inside WHERE linksto = 'chartevents'
), chosen AS (
    SELECT * FROM charted UNION SELECT stay_id, hour FROM inside ANTI JOIN charted USING (stay_id)
), medians AS (
    PIVOT inside
    ON feature IN (
        hr, o2sat, temp, sbp, dbp, resp, etco2, "map", fio2, baseexcess, hco3, ph, paco2, sao2, ast, bun,
        alkalinephos, calcium, chloride, creatinine, bilirubin_direct, glucose, lactate, magnesium, phosphate,
        potassium, bilirubin_total, troponini, hct, hgb, ptt, wbc, fibrinogen, platelets
    )
    USING median(clean_value) GROUP BY stay_id, hour
)
SELECT subject_id, hadm_id, stay_id, gender, age, unit1, unit2, hospadmtime, iculos, hour,
       medians.* EXCLUDE (stay_id, hour), (regimen IS NOT NULL)::INTEGER AS antibiotic_flag,
       coalesce(antibiotic_count, 0) AS antibiotic_count, antibiotics_used, icu_intime
FROM chosen
JOIN medians USING (stay_id, hour)
JOIN described_stays USING (stay_id)
LEFT JOIN stay_regimens USING (stay_id, hour)
