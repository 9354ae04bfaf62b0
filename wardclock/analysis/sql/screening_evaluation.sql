-- SIRS alarms against the labels and the onsets.
-- uses: sirs_screening, sepsis_onsets
WITH alarms AS (
    SELECT threshold, stay_id, hour, sepsislabel, sirs_score >= threshold AS alarm
    FROM (SELECT unnest([1, 2, 3, 4]) AS threshold) LEFT JOIN sirs_screening ON true
), confusion AS (
    SELECT threshold, count(*) FILTER (alarm AND sepsislabel = 1) AS true_positives,
           count(*) FILTER (alarm AND sepsislabel = 0) AS false_positives,
           count(*) FILTER (NOT alarm AND sepsislabel = 1) AS false_negatives,
           count(*) FILTER (NOT alarm AND sepsislabel = 0) AS true_negatives,
           avg(alarm::INTEGER) FILTER (sepsislabel = 1) AS sensitivity,
           avg(1 - alarm::INTEGER) FILTER (sepsislabel = 0) AS specificity
    FROM alarms
    GROUP BY ALL
), catches AS (
    SELECT threshold, stay_id, max(date_sub('microsecond', hour, sepsis_time)) / 3.6e9 AS lead_hours
    FROM alarms JOIN sepsis_onsets USING (stay_id)
    WHERE alarm AND hour BETWEEN sepsis_time - INTERVAL 12 HOUR AND sepsis_time
    GROUP BY ALL
)
SELECT confusion.*, count(lead_hours) AS caught_onsets, avg(lead_hours) AS mean_lead_hours
FROM confusion LEFT JOIN catches USING (threshold)
GROUP BY ALL
