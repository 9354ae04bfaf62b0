-- Antibiotic exposure per label.
-- uses: sepsis_dataset
SELECT 'Antibiotic-Sepsis Relationship' AS check_type, *,
       floor(10000 * records_with_antibiotics / total_records + 0.5) / 100 AS antibiotic_rate_percent
FROM (
    SELECT sepsislabel, count(hour) AS total_records, count(*) FILTER (antibiotic_flag = 1) AS records_with_antibiotics
    FROM sepsis_dataset
    GROUP BY ALL
)
