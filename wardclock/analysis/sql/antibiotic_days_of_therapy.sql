-- Days of therapy per care unit and month.
-- uses: icu_cohort, drug_hours
WITH stay_dates AS (
    SELECT stay_id, coalesce(first_careunit, '(unknown)') AS care_unit,
           unnest(generate_series(date_trunc('day', intime), outtime, INTERVAL 1 DAY))::DATE AS on_date
    FROM icustays SEMI JOIN icu_cohort USING (stay_id)
), therapy AS (
    SELECT stay_id, hour::DATE AS on_date, count(DISTINCT antibiotic) AS drugs FROM drug_hours GROUP BY ALL
)
SELECT care_unit, date_trunc('month', on_date)::DATE AS month_start, count(*) AS stay_days,
       count(drugs) AS treated_days, coalesce(sum(drugs), 0)::BIGINT AS therapy_days,
       1000 * therapy_days / stay_days AS therapy_days_per_1000
FROM stay_dates LEFT JOIN therapy USING (stay_id, on_date)
GROUP BY care_unit, month_start
