-- The cohort's bedside readings with their raw and cleaned values.
-- uses: panel_readings
SELECT stay_id, charttime, hour, itemid, feature, valuenum, clean_value
FROM panel_readings WHERE linksto = 'chartevents'
