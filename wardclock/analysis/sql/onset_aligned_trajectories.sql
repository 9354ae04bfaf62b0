-- Each feature from a day before to a day after onset.
-- uses: dataset_cells, sepsis_onsets
SELECT feature, date_sub('hour', date_trunc('hour', sepsis_time), hour)::INTEGER AS hours_from_onset,
       count(*) AS stay_count, avg(cell) AS mean_value, median(cell) AS median_value
FROM dataset_cells JOIN sepsis_onsets USING (stay_id)
WHERE cell IS NOT NULL AND hours_from_onset BETWEEN -24 AND 24
GROUP BY ALL
