-- Onsets and positive labels per lead and warm-up.
-- uses: icu_cohort, onset_audit, sepsis_dataset
WITH designs AS (
    SELECT lead_hours, unnest([0, 4, 8]) AS warmup_hours FROM (SELECT unnest([0, 3, 6, 12, 24]) AS lead_hours)
), onsets AS (
    SELECT stay_id, sepsis_time, icu_intime
    FROM onset_audit JOIN icu_cohort USING (stay_id)
    WHERE outcome IN ('accepted', 'too_early')
)
SELECT lead_hours, warmup_hours, count(DISTINCT onsets.stay_id) AS onset_stays, count(hour) AS positive_labels,
       count(DISTINCT positive.stay_id) AS sepsis_stays,
       count(hour) / (SELECT nullif(count(*), 0) FROM sepsis_dataset) AS positive_share
FROM designs
LEFT JOIN onsets ON sepsis_time >= icu_intime + to_hours(warmup_hours)
LEFT JOIN sepsis_dataset AS positive ON positive.stay_id = onsets.stay_id
    AND hour >= greatest(sepsis_time - to_hours(lead_hours), icu_intime + to_hours(warmup_hours))
GROUP BY lead_hours, warmup_hours
