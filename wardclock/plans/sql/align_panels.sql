-- The three hourly panels on all their hours.
-- uses: vitals_hourly, labs_hourly, antibiotic_hours
SELECT stay_id, hour, vitals.stay_id IS NOT NULL AS has_vitals, labs.stay_id IS NOT NULL AS has_labs,
       drugs.stay_id IS NOT NULL AS has_antibiotics,
       vitals.* EXCLUDE (stay_id, hour), labs.* EXCLUDE (stay_id, hour), antibiotic_count, antibiotics_used
FROM vitals_hourly AS vitals
FULL JOIN labs_hourly AS labs USING (stay_id, hour)
FULL JOIN antibiotic_hours AS drugs USING (stay_id, hour)
