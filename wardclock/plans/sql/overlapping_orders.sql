-- The orders that count for a stay, eligible or not, with the clock hours that they cover.
SELECT stay_id, orders.antibiotic, starttime, coalesce(stoptime, outtime) AS ends_at,
       range(date_trunc('hour', greatest(starttime, intime)),
             date_trunc('hour', least(ends_at, outtime)) + INTERVAL 1 HOUR, INTERVAL 1 HOUR) AS covered
FROM antibiotic AS orders
JOIN icustays USING (stay_id)
WHERE starttime >= intime - INTERVAL 24 HOUR AND starttime < outtime AND ends_at > intime
