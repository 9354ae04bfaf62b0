-- Per cohort stay, the hours of each panel that the dataset lacks.
-- uses: icu_cohort, sepsis_dataset, align_panels
WITH per_stay AS (
    SELECT stay_id, count(sepsislabel) AS kept, count(sepsislabel) FILTER (has_vitals) AS kept_vitals,
           count(*) FILTER (sepsislabel IS NULL AND has_vitals) AS vitals,
           count(*) FILTER (sepsislabel IS NULL AND has_labs) AS labs,
           count(*) FILTER (sepsislabel IS NULL AND has_antibiotics) AS drugs
    FROM align_panels LEFT JOIN sepsis_dataset USING (stay_id, hour)
    GROUP BY ALL
)
SELECT stay_id, CASE WHEN kept_vitals > 0 THEN 'vitals' WHEN kept > 0 THEN 'labs' ELSE 'none' END AS hour_source,
       len([h FOR h IN generate_series(date_trunc('hour', icu_intime), icu_outtime, INTERVAL 1 HOUR)
            IF h >= icu_intime]) AS possible_hours,
       coalesce(kept, 0) AS dataset_hours, coalesce(vitals, 0) AS lost_vitals_hours,
       coalesce(labs, 0) AS lost_lab_hours, coalesce(drugs, 0) AS lost_antibiotic_hours
FROM icu_cohort LEFT JOIN per_stay USING (stay_id)
