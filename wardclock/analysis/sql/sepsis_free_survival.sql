-- Kaplan-Meier estimate of staying free of sepsis.
-- uses: icu_cohort, sepsis_onsets
WITH endings AS (
    SELECT unit1, coalesce(sepsis_time <= icu_outtime, false) AS onset,
           ceil(date_sub('microsecond', icu_intime, if(onset, sepsis_time, icu_outtime)) / 3.6e9)::BIGINT
               AS elapsed_hours,
           count(*) OVER (PARTITION BY unit1 ORDER BY elapsed_hours DESC) AS at_risk
    FROM icu_cohort LEFT JOIN sepsis_onsets USING (stay_id)
)
SELECT unit1, elapsed_hours, at_risk, count(*) FILTER (onset) AS onset_count,
       count(*) FILTER (NOT onset) AS censored_count,
       product(1 - onset_count / at_risk) OVER (PARTITION BY unit1 ORDER BY elapsed_hours) AS survival
FROM endings
GROUP BY unit1, elapsed_hours, at_risk
