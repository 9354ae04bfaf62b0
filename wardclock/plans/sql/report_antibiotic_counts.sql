-- Treated hours and their stays per number of drugs, with each number's share of all treated hours.
-- uses: sepsis_dataset
WITH treated AS (SELECT * FROM sepsis_dataset WHERE antibiotic_flag = 1)
SELECT 'Antibiotic Usage Details' AS report_type, antibiotic_count, count(*) AS record_count,
       count(DISTINCT stay_id) AS stay_count,
       floor(10000 * count(*) / (SELECT count(*) FROM treated) + 0.5) / 100 AS percentage
FROM treated
GROUP BY antibiotic_count
ORDER BY antibiotic_count
