-- Onsets, deaths and stay length by unit, gender and age, with all subtotals.
-- uses: icu_cohort, sepsis_onsets
WITH classified AS (
    SELECT ['other', 'medical', 'surgical', 'both'][1 + unit1 + 2 * unit2] AS unit,
           if(gender IN ('M', 'F'), gender, 'unknown') AS sex,
           CASE WHEN age <= 44 THEN '18-44' WHEN age <= 64 THEN '45-64' WHEN age <= 79 THEN '65-79' ELSE '80-89' END
               AS band,
           icu_cohort.subject_id, sepsis_time, hospital_expire_flag, iculos
    FROM icu_cohort JOIN admissions USING (hadm_id) LEFT JOIN sepsis_onsets USING (stay_id)
)
SELECT coalesce(unit, 'all') AS unit_group, coalesce(sex, 'all') AS gender_group, coalesce(band, 'all') AS age_band,
       count(*) AS stay_count, count(DISTINCT subject_id) AS patient_count, count(sepsis_time) AS onset_stays,
       count(*) FILTER (hospital_expire_flag = 1) AS death_stays, count(sepsis_time) / count(*) AS onset_share,
       median(iculos) AS median_iculos
FROM classified
GROUP BY CUBE (unit, sex, band)
HAVING count(*) > 0
