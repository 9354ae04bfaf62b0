-- The labelled hourly dataset.
-- uses: chosen_hours, icu_cohort, sepsis_onsets
SELECT chosen_hours.* EXCLUDE (icu_intime) REPLACE (coalesce("map", (sbp + 2 * dbp) / 3) AS "map"),
       if(hour + INTERVAL 6 HOUR >= sepsis_time AND hour - INTERVAL 4 HOUR >= icu_intime, 1, 0) AS sepsislabel
FROM chosen_hours
SEMI JOIN icu_cohort USING (stay_id)
LEFT JOIN sepsis_onsets USING (stay_id)
