-- Every event with a rule and a number, once for each stay that holds it, eligible or not.
WITH placed AS (
    SELECT 'chartevents' AS linksto, stay_id, NULL AS labevent_id, charttime, storetime, itemid, valuenum
    FROM chartevents JOIN icustays USING (stay_id)
    WHERE charttime BETWEEN intime AND outtime
    UNION ALL
    SELECT 'labevents', stay_id, labevent_id, charttime, storetime, itemid, valuenum
    FROM labevents JOIN icustays USING (subject_id, hadm_id)
    WHERE charttime BETWEEN intime AND outtime
)
SELECT placed.*, panel, feature, date_trunc('hour', charttime) AS hour,
       if(valuenum BETWEEN valid_low AND valid_high, if(fahrenheit, (valuenum - 32) * 5 / 9, valuenum), NULL)
           AS clean_value
FROM placed JOIN feature_rules USING (linksto, itemid)
WHERE valuenum IS NOT NULL
