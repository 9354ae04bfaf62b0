-- Each cohort stay's outcome, with its labelled hours and its treatment and lactate after onset.
-- uses: icu_cohort, sepsis_onsets, sepsis_dataset
SELECT stay_id, stay.subject_id, sepsis_time, hospital_expire_flag, count(hour) AS hour_count,
       count(*) FILTER (sepsislabel = 1) AS positive_hours,
       count(*) FILTER (antibiotic_flag = 1 AND hour >= sepsis_time) AS treated_hours_after_onset,
       max(lactate) FILTER (hour >= sepsis_time) AS peak_lactate_after_onset
FROM icu_cohort AS stay
JOIN admissions USING (hadm_id)
LEFT JOIN sepsis_onsets USING (stay_id)
LEFT JOIN sepsis_dataset USING (stay_id)
GROUP BY ALL
