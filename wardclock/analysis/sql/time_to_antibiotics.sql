-- Treatment at and after each onset.
-- uses: overlapping_orders, sepsis_onsets
SELECT stay_id, sepsis_time,
       count(*) FILTER (starttime < sepsis_time AND ends_at >= sepsis_time) > 0 AS already_treated,
       min(starttime) FILTER (starttime >= sepsis_time) AS next_start,
       (list(antibiotic ORDER BY starttime, antibiotic NULLS LAST) FILTER (starttime >= sepsis_time))[1]
           AS next_antibiotic,
       date_sub('microsecond', sepsis_time, next_start) / 3.6e9 AS delay_hours
FROM sepsis_onsets LEFT JOIN overlapping_orders USING (stay_id)
GROUP BY stay_id, sepsis_time
