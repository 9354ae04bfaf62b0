-- Every order, clipped to its stay or with the reason why it is dropped.
-- uses: icu_cohort
SELECT stay_id, orders.antibiotic, starttime, stoptime,
       CASE WHEN icu_cohort.stay_id IS NULL THEN 'no_cohort_stay'
            WHEN starttime IS NULL THEN 'no_start'
            WHEN starttime >= icu_outtime OR stoptime <= icu_intime THEN 'no_overlap'
            WHEN starttime + INTERVAL 24 HOUR < icu_intime THEN 'started_too_early'
            ELSE 'kept' END AS outcome,
       if(outcome = 'kept', greatest(starttime, icu_intime), NULL) AS clipped_start,
       if(outcome = 'kept', least(stoptime, icu_outtime), NULL) AS clipped_stop,
       len(generate_series(date_trunc('hour', clipped_start), clipped_stop, INTERVAL 1 HOUR)) AS hours_covered
FROM antibiotic AS orders LEFT JOIN icu_cohort USING (stay_id)
