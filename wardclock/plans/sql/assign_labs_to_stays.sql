-- Each result with every stay during which it was drawn.
SELECT labevent_id, stay_id, itemid, charttime, valuenum,
       date_sub('microsecond', intime, charttime) / 3.6e9 AS hours_since_intime,
       count(*) OVER (PARTITION BY labevent_id) AS stay_matches
FROM labevents JOIN icustays USING (subject_id, hadm_id)
WHERE charttime BETWEEN intime AND outtime
