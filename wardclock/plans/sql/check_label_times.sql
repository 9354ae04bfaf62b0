-- Number and time span of the septic hours.
-- uses: dataset_totals
SELECT 'Sepsis Label Time Logic Validation' AS check_type, coalesce(septic, 0) AS total_sepsis_hours,
       septic_stays AS sepsis_stays, first_septic AS earliest_positive_label, last_septic AS latest_positive_label
FROM dataset_totals
