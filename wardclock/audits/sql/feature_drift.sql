-- Each feature's coverage and level per quarter, against all quarters together.
-- uses: dataset_cells
WITH overall AS (
    SELECT feature, count(cell) / count(*) AS coverage, avg(cell) AS centre, stddev_pop(cell) AS spread
    FROM dataset_cells
    GROUP BY feature
)
SELECT feature, date_trunc('quarter', hour)::DATE AS quarter_start, count(*) AS hour_count, count(cell) AS value_count,
       value_count / hour_count / nullif(coverage, 0) AS coverage_ratio, avg(cell) AS mean_value,
       if(spread > 1e-9, (mean_value - centre) / spread, NULL) AS mean_shift
FROM dataset_cells JOIN overall USING (feature)
GROUP BY feature, quarter_start, coverage, centre, spread
