-- The overall counts of the dataset that several checks and reports show.
-- uses: sepsis_dataset, icu_cohort
SELECT count(*) AS records, count(DISTINCT stay_id) AS stays,
       sum(sepsislabel)::BIGINT AS septic, count(DISTINCT stay_id) FILTER (sepsislabel = 1) AS septic_stays,
       min(hour) FILTER (sepsislabel = 1) AS first_septic, max(hour) FILTER (sepsislabel = 1) AS last_septic,
       count(*) FILTER (sepsislabel = 1 AND hour - INTERVAL 4 HOUR < icu_intime) AS septic_in_warmup,
       sum(antibiotic_flag)::BIGINT AS treated, count(DISTINCT stay_id) FILTER (antibiotic_flag = 1) AS treated_stays,
       max(antibiotic_count) AS most_drugs,
       count(*) FILTER (hour BETWEEN icu_intime AND icu_outtime) AS inside
FROM sepsis_dataset JOIN icu_cohort USING (stay_id)
