-- The accepted onsets of the cohort.
-- uses: icu_cohort
SELECT stay_id, least(suspected_infection_time, sofa_time) AS sepsis_time, suspicion.sepsis3,
       suspected_infection_time AS suspicion_time, sofa_time, true AS time_window_valid,
       date_sub('microsecond', suspected_infection_time, sofa_time) / 3.6e9 AS time_diff_hours
FROM sepsis3 AS suspicion
JOIN icu_cohort USING (stay_id)
WHERE suspicion.sepsis3 AND time_diff_hours BETWEEN -24 AND 12 AND sepsis_time >= icu_intime + INTERVAL 4 HOUR
