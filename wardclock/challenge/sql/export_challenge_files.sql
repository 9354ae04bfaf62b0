-- The dataset in the challenge's layout, with a line for every hour from a stay's first to its last.
-- uses: sepsis_dataset, icu_cohort, sepsis_onsets
WITH grid AS (
    SELECT stay_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM sepsis_dataset
    GROUP BY stay_id
)
SELECT stay_id || '.psv' AS file_name, hr, o2sat, temp, sbp, "map", dbp, resp, etco2, baseexcess, hco3,
       fio2 / 100 AS fio2, ph, paco2, sao2, ast, bun, alkalinephos, calcium, chloride, creatinine,
       bilirubin_direct, glucose, lactate, magnesium, phosphate, potassium, bilirubin_total, troponini, hct,
       hgb, ptt, wbc, fibrinogen, platelets, stay.age,
       CASE stay.gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender, stay.unit1, stay.unit2,
       -stay.hospadmtime AS hospadmtime,
       row_number() OVER (PARTITION BY stay_id ORDER BY hour)::INTEGER AS iculos,
       if(hour + INTERVAL 6 HOUR >= sepsis_time AND hour - INTERVAL 4 HOUR >= icu_intime, 1, 0) AS sepsislabel
FROM grid
JOIN icu_cohort AS stay USING (stay_id)
LEFT JOIN sepsis_onsets USING (stay_id)
LEFT JOIN sepsis_dataset USING (stay_id, hour)
