-- Size, label rate and antibiotic rate.
-- uses: dataset_totals
SELECT 'Final Data Summary' AS report_type, stays AS total_stays, records AS total_records,
       septic AS positive_labels, septic_stays AS sepsis_stays,
       floor(10000 * septic / records + 0.5) / 100 AS positive_rate_percent,
       treated AS antibiotic_records, treated_stays AS antibiotic_stays,
       floor(10000 * treated / records + 0.5) / 100 AS antibiotic_rate_percent
FROM dataset_totals
