-- The dataset under the broad study's thresholds, with mean and diastolic pressure exchanged.
-- uses: chosen_hours
WITH onsets AS (
    SELECT stay_id, least(suspected_infection_time, sofa_time) AS sepsis_time
    FROM sepsis3 AS suspicion JOIN icustays USING (stay_id)
    WHERE suspicion.sepsis3 AND sepsis_time >= intime + INTERVAL 6 HOUR
      AND date_sub('microsecond', suspected_infection_time, sofa_time) / 3.6e9 BETWEEN -48 AND 24
)
SELECT h.* EXCLUDE (icu_intime) REPLACE (h."map" AS dbp, coalesce(h.dbp, (sbp + 2 * h."map") / 3) AS "map"),
       if(hour + INTERVAL 12 HOUR >= sepsis_time AND hour - INTERVAL 6 HOUR >= icu_intime, 1, 0) AS sepsislabel
FROM chosen_hours AS h
LEFT JOIN onsets USING (stay_id)
WHERE iculos >= 12 AND age BETWEEN 16 AND 99
