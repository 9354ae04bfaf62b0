-- The rows of each stage before and after the cohort is narrowed to stays of at least 24 hours.
-- uses: icu_cohort, antibiotic_hours, vitals_hourly, labs_hourly, sepsis_onsets, sepsis_dataset
WITH stage_rows AS (
    SELECT 'icu_cohort' AS stage_name, stay_id FROM icu_cohort
    UNION ALL SELECT 'antibiotic_hours', stay_id FROM antibiotic_hours
    UNION ALL SELECT 'vitals_hourly', stay_id FROM vitals_hourly
    UNION ALL SELECT 'labs_hourly', stay_id FROM labs_hourly
    UNION ALL SELECT 'sepsis_onsets', stay_id FROM sepsis_onsets
    UNION ALL SELECT 'sepsis_dataset', stay_id FROM sepsis_dataset
    UNION ALL SELECT unnest([
        'icu_cohort', 'antibiotic_hours', 'vitals_hourly', 'labs_hourly', 'sepsis_onsets', 'sepsis_dataset'
    ]), NULL
)
SELECT stage_name, count(stay_id) AS rows_before,
       count(stay_id) FILTER (stage_name = 'labs_hourly' OR iculos >= 24) AS rows_after,
       stage_name != 'labs_hourly' AS rebuilt
FROM stage_rows LEFT JOIN icu_cohort USING (stay_id)
GROUP BY stage_name
