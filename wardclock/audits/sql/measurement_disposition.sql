-- The fate of every raw reading and result, counted per item.
-- uses: icu_cohort
WITH placed AS (
    SELECT 'chartevents' AS linksto, itemid, valuenum, icu_cohort.stay_id IS NOT NULL AS has_stay,
           charttime BETWEEN icu_intime AND icu_outtime AS in_stay
    FROM chartevents LEFT JOIN icu_cohort USING (stay_id)
    UNION ALL
    SELECT 'labevents', itemid, valuenum, count(stay_id) > 0, bool_or(charttime BETWEEN intime AND outtime)
    FROM labevents LEFT JOIN icustays USING (subject_id, hadm_id)
    GROUP BY labevent_id, itemid, valuenum
), counts AS (
    SELECT linksto AS table_name, itemid,
           CASE WHEN feature IS NULL THEN 'no_rule'
                WHEN valuenum IS NULL THEN 'no_value'
                WHEN NOT has_stay THEN 'no_stay'
                WHEN in_stay IS NOT TRUE THEN 'outside_stay'
                WHEN valuenum NOT BETWEEN valid_low AND valid_high THEN 'out_of_range'
                ELSE 'used' END AS outcome,
           count(*) AS row_count
    FROM placed LEFT JOIN feature_rules USING (linksto, itemid)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, itemid) AS item_share FROM counts
