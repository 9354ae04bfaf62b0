-- Runs of consecutive hours under one drug.
-- uses: drug_hours, overlapping_orders
WITH courses AS (
    SELECT stay_id, antibiotic, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS course_hours
    FROM (
        SELECT *, hour - to_hours(row_number() OVER (PARTITION BY stay_id, antibiotic ORDER BY hour)) AS course
        FROM drug_hours
    )
    GROUP BY stay_id, antibiotic, course
)
SELECT stay_id, antibiotic, row_number() OVER (PARTITION BY stay_id, antibiotic ORDER BY first_hour)::INTEGER
           AS course_no,
       first_hour, last_hour, course_hours, count(*) AS order_count
FROM courses JOIN overlapping_orders USING (stay_id, antibiotic)
WHERE covered[1] BETWEEN first_hour AND last_hour
GROUP BY stay_id, antibiotic, first_hour, last_hour, course_hours
