-- Hourly values that were unknown or different at the end of their hour, per feature.
-- uses: panel_readings
WITH cells AS (
    SELECT stay_id, hour, feature, median(clean_value) AS settled,
           median(clean_value) FILTER (storetime < hour + INTERVAL 1 HOUR) AS known,
           count(*) FILTER (storetime IS NULL OR storetime >= hour + INTERVAL 1 HOUR) AS late
    FROM panel_readings
    WHERE clean_value IS NOT NULL
    GROUP BY ALL
)
SELECT feature, count(*) AS cell_count, count(*) - count(known) AS unknown_cells,
       count(*) FILTER (abs(known - settled) > 1e-9) AS revised_cells,
       cell_count - unknown_cells - revised_cells AS settled_cells, sum(late)::BIGINT AS late_readings
FROM cells
GROUP BY feature
