-- Every suspected infection, with the reason why its onset is accepted or rejected.
-- uses: icu_cohort
SELECT stay_id, least(suspected_infection_time, sofa_time) AS sepsis_time,
       date_sub('microsecond', suspected_infection_time, sofa_time) / 3.6e9 AS time_diff_hours,
       coalesce(time_diff_hours BETWEEN -24 AND 12, false) AS time_window_valid,
       CASE WHEN icu_cohort.stay_id IS NULL THEN 'no_cohort_stay'
            WHEN suspicion.sepsis3 IS NOT TRUE THEN 'not_sepsis'
            WHEN suspected_infection_time IS NULL OR sofa_time IS NULL THEN 'missing_time'
            WHEN NOT time_window_valid THEN 'outside_window'
            WHEN sepsis_time < icu_intime + INTERVAL 4 HOUR THEN 'too_early'
            ELSE 'accepted' END AS outcome
FROM sepsis3 AS suspicion LEFT JOIN icu_cohort USING (stay_id)
