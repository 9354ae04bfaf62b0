-- Coverage and distribution of each feature per label.
-- uses: dataset_cells
SELECT feature, sepsislabel, count(*) AS row_count, count(cell) AS value_count,
       count(DISTINCT stay_id) FILTER (cell IS NOT NULL) AS stay_count, 1 - count(cell) / count(*) AS missing_share,
       avg(cell) AS mean_value, stddev_samp(cell) AS sd_value, min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75,
       max(cell) AS max_value
FROM dataset_cells
GROUP BY ALL
