-- The challenge's utility of SIRS alarms.
-- uses: sirs_screening, sepsis_onsets
WITH valued AS (
    SELECT sirs_score, date_sub('microsecond', sepsis_time, hour) / 3.6e9 AS t,
           CASE WHEN t > 3 THEN 0 WHEN t > -6 THEN (3 - t) / 9 ELSE greatest((t + 12) / 6, -0.05) END AS if_alarm,
           if(t > -6 AND t <= 3, -2 * (t + 6) / 9, 0) AS if_silent
    FROM sirs_screening LEFT JOIN sepsis_onsets USING (stay_id)
)
SELECT threshold, count(*) FILTER (sirs_score >= threshold) AS alarm_hours,
       count(*) FILTER (sirs_score >= threshold AND if_alarm > if_silent) AS helpful_hours,
       coalesce(sum(if(sirs_score >= threshold, if_alarm, if_silent)) - sum(if_silent), 0) AS utility_gain,
       utility_gain / nullif(sum(greatest(if_alarm, if_silent)) - sum(if_silent), 0) AS normalised_utility
FROM (SELECT unnest([1, 2, 3, 4]) AS threshold) LEFT JOIN valued ON true
GROUP BY threshold
