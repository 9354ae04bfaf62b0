-- The readings behind the hourly panels: the cohort's bedside readings and the results of all stays.
-- uses: stay_readings, icu_cohort
SELECT * FROM stay_readings WHERE linksto = 'labevents' OR stay_id IN (SELECT stay_id FROM icu_cohort)
