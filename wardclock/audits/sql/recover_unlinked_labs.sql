-- The most likely stay of each result without an admission id.
SELECT labevent_id, subject_id, icustays.hadm_id, stay_id, itemid, charttime,
       count(*) OVER (PARTITION BY labevent_id) AS candidate_count
FROM labevents JOIN icustays USING (subject_id)
WHERE labevents.hadm_id IS NULL AND charttime BETWEEN intime AND outtime
QUALIFY row_number() OVER (PARTITION BY labevent_id ORDER BY intime DESC, stay_id) = 1
