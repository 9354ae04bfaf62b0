-- Hourly antibiotic exposure of the cohort.
-- uses: stay_regimens, icu_cohort
SELECT stay_id, hour, antibiotic_count, antibiotics_used, 1 AS antibiotic_flag
FROM stay_regimens SEMI JOIN icu_cohort USING (stay_id)
