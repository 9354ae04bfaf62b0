-- What the dataset holds per month of discharge.
-- uses: sepsis_dataset, icu_cohort
SELECT date_trunc('month', icu_outtime)::DATE AS discharge_month, count(DISTINCT stay_id) AS stay_count,
       count(*) AS row_count, count(*) FILTER (sepsislabel = 1) AS positive_labels,
       count(*) FILTER (antibiotic_flag = 1) AS antibiotic_records, min(hour) AS first_hour, max(hour) AS last_hour
FROM sepsis_dataset JOIN icu_cohort USING (stay_id)
GROUP BY ALL
