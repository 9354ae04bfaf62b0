-- The ten most frequent drug lists, with each one's share of all hours that have a list.
-- uses: sepsis_dataset
WITH listed AS (SELECT * FROM sepsis_dataset WHERE antibiotics_used IS NOT NULL)
SELECT 'Top Antibiotic Combinations' AS report_type, antibiotics_used, count(*) AS usage_count,
       count(DISTINCT stay_id) AS unique_stays,
       floor(10000 * count(*) / (SELECT count(*) FROM listed) + 0.5) / 100 AS percentage
FROM listed
GROUP BY antibiotics_used
ORDER BY usage_count DESC, antibiotics_used
LIMIT 10
