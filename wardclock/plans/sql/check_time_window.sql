-- The share of hours inside their stay.
-- uses: dataset_totals
SELECT 'Time Window Consistency' AS check_type, records AS total_records, inside AS valid_time_records,
       floor(10000 * inside / nullif(records, 0) + 0.5) / 100 AS time_consistency_percentage
FROM dataset_totals
