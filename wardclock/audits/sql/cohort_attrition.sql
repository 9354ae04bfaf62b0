-- Stays and patients left after each selection step.
-- uses: described_stays, icu_cohort, sepsis_dataset
WITH survivors AS (
    SELECT 1 AS step_no, stay_id, subject_id FROM icustays
    UNION SELECT 2, stay_id, subject_id FROM described_stays
    UNION SELECT 3, stay_id, subject_id FROM described_stays WHERE iculos >= 8
    UNION SELECT 4, stay_id, subject_id FROM icu_cohort
    UNION SELECT 5, stay_id, subject_id FROM sepsis_dataset
    UNION SELECT 6, stay_id, subject_id FROM sepsis_dataset WHERE sepsislabel = 1
)
SELECT step_no, step_name, count(stay_id) AS stay_count, count(DISTINCT subject_id) AS patient_count,
       coalesce(lag(stay_count) OVER (ORDER BY step_no) - stay_count, 0) AS stays_dropped
FROM (VALUES (1, 'all_stays'), (2, 'linked'), (3, 'long_enough'), (4, 'adult'), (5, 'has_hours'), (6, 'has_positive'))
    AS steps(step_no, step_name)
LEFT JOIN survivors USING (step_no)
GROUP BY step_no, step_name
