-- The four SIRS signs of every hour.
-- uses: sepsis_dataset
WITH recent AS (
    SELECT stay_id, hour, sepsislabel,
           round(last_value(temp IGNORE NULLS) OVER four_hours::VARCHAR::DECIMAL(30, 20), 2) AS degrees,
           last_value(hr IGNORE NULLS) OVER four_hours AS beats,
           last_value(resp IGNORE NULLS) OVER four_hours AS breaths,
           last_value(paco2 IGNORE NULLS) OVER one_day AS co2,
           last_value(wbc IGNORE NULLS) OVER one_day AS cells
    FROM sepsis_dataset
    WINDOW four_hours AS (PARTITION BY stay_id ORDER BY hour RANGE INTERVAL 4 HOUR PRECEDING),
           one_day AS (PARTITION BY stay_id ORDER BY hour RANGE INTERVAL 24 HOUR PRECEDING)
)
SELECT stay_id, hour, if(degrees > 38 OR degrees < 36, 1, 0) AS temp_sign, if(beats > 90, 1, 0) AS hr_sign,
       if(breaths > 20 OR co2 < 32, 1, 0) AS resp_sign, if(cells > 12 OR cells < 4, 1, 0) AS wbc_sign,
       temp_sign + hr_sign + resp_sign + wbc_sign AS sirs_score, sepsislabel
FROM recent
