-- Runs of at least two consecutive hours with a systolic pressure below 90.
-- uses: sepsis_dataset
WITH low AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY stay_id ORDER BY hour)) AS episode
    FROM sepsis_dataset
    WHERE sbp < 90
)
SELECT stay_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS episode_hours, min(sbp) AS lowest_sbp,
       max(lactate) AS highest_lactate, sum(antibiotic_flag)::BIGINT AS treated_hours,
       sum(sepsislabel)::BIGINT AS positive_hours
FROM low
GROUP BY stay_id, episode
HAVING count(*) >= 2
