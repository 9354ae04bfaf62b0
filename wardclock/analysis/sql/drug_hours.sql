-- One row per cohort stay, hour and named drug.
-- uses: stay_regimens, icu_cohort
SELECT stay_id, hour, unnest(regimen) AS antibiotic FROM stay_regimens SEMI JOIN icu_cohort USING (stay_id)
