-- Differences between the hourly medians of the two items of a feature.
-- uses: panel_readings
WITH pairs AS (
    SELECT feature, min(itemid) AS item_a, max(itemid) AS item_b FROM feature_rules GROUP BY ALL HAVING count(*) = 2
), medians AS (
    SELECT stay_id, hour, feature, itemid, median(clean_value) AS middle FROM panel_readings GROUP BY ALL
), differences AS (
    SELECT feature, b.middle - a.middle AS difference
    FROM medians AS a JOIN medians AS b USING (stay_id, hour, feature)
    WHERE a.itemid < b.itemid
)
SELECT feature, item_a, item_b, count(difference) AS paired_hours, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_abs_difference, stddev_samp(difference) AS sd_difference
FROM pairs LEFT JOIN differences USING (feature)
GROUP BY ALL
