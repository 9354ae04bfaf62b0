-- Overall antibiotic exposure.
-- uses: dataset_totals
SELECT 'Antibiotic Data Validation' AS check_type, records AS total_records, treated AS records_with_antibiotics,
       treated_stays AS stays_with_antibiotics,
       floor(10000 * treated / records + 0.5) / 100 AS antibiotic_usage_rate_percent,
       most_drugs AS max_concurrent_antibiotics
FROM dataset_totals
