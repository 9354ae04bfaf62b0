-- Every onset paired with every stay that could be its control, and the best four of those.
-- uses: icu_cohort, sepsis_onsets
WITH pairs AS (
    SELECT cases.stay_id AS case_stay_id, controls.stay_id AS control_stay_id, sepsis_time, controls.icu_outtime,
           abs(controls.age - cases.age) AS age_gap,
           abs(epoch_us(controls.icu_intime) - epoch_us(cases.icu_intime)) AS time_gap,
           controls.icu_intime + (sepsis_time - cases.icu_intime) AS index_time
    FROM icu_cohort AS cases
    JOIN sepsis_onsets ON sepsis_onsets.stay_id = cases.stay_id AND sepsis_time <= cases.icu_outtime
    JOIN icu_cohort AS controls
      ON controls.subject_id != cases.subject_id AND controls.unit1 = cases.unit1 AND controls.unit2 = cases.unit2
     AND controls.gender IS NOT DISTINCT FROM cases.gender
)
SELECT case_stay_id, control_stay_id,
       (row_number() OVER (PARTITION BY case_stay_id ORDER BY age_gap, time_gap, control_stay_id))::INT AS match_rank,
       age_gap, sepsis_time, index_time
FROM pairs
WHERE index_time <= icu_outtime AND NOT EXISTS (
    SELECT 1 FROM sepsis3 AS found
    WHERE found.stay_id = control_stay_id AND found.sepsis3
      AND least(found.suspected_infection_time, found.sofa_time) <= index_time
)
QUALIFY match_rank <= 4
