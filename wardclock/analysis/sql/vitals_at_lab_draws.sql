-- Each result of a cohort stay with the last valid reading of every vital sign at or before its draw.
-- uses: assign_labs_to_stays, icu_cohort, clean_chart_measurements
WITH instants AS (
    SELECT stay_id, feature, charttime AS taken, median(clean_value) AS reading
    FROM clean_chart_measurements
    WHERE clean_value IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT *, lead(taken, 1, 'infinity') OVER (PARTITION BY stay_id, feature ORDER BY taken) AS replaced FROM instants
)
SELECT labevent_id, result.stay_id, itemid, charttime, valuenum,
       max(reading) FILTER (feature = 'hr') AS hr, max(taken) FILTER (feature = 'hr') AS hr_time,
       max(reading) FILTER (feature = 'o2sat') AS o2sat, max(taken) FILTER (feature = 'o2sat') AS o2sat_time,
       max(reading) FILTER (feature = 'temp') AS temp, max(taken) FILTER (feature = 'temp') AS temp_time,
       max(reading) FILTER (feature = 'sbp') AS sbp, max(taken) FILTER (feature = 'sbp') AS sbp_time,
       max(reading) FILTER (feature = 'dbp') AS dbp, max(taken) FILTER (feature = 'dbp') AS dbp_time,
       max(reading) FILTER (feature = 'map') AS "map", max(taken) FILTER (feature = 'map') AS map_time,
       max(reading) FILTER (feature = 'resp') AS resp, max(taken) FILTER (feature = 'resp') AS resp_time,
       max(reading) FILTER (feature = 'etco2') AS etco2, max(taken) FILTER (feature = 'etco2') AS etco2_time,
       max(reading) FILTER (feature = 'fio2') AS fio2, max(taken) FILTER (feature = 'fio2') AS fio2_time
FROM assign_labs_to_stays AS result
SEMI JOIN icu_cohort USING (stay_id)
LEFT JOIN held ON held.stay_id = result.stay_id AND taken <= charttime AND charttime < replaced
GROUP BY ALL
