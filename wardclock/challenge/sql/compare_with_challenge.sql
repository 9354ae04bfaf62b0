-- Each feature's distribution in the dataset against that in the challenge's data.
-- uses: dataset_cells, load_challenge_files
WITH sides AS (
    SELECT feature, true AS own, round(cell, 6) AS x FROM dataset_cells WHERE cell IS NOT NULL
    UNION ALL
    SELECT feature, false, round(if(feature = 'fio2', cell * 100, cell), 6)
    FROM load_challenge_files
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (file_name, line_no, site, sepsislabel))))
), shares AS (
    SELECT *, sum(own::INTEGER) OVER up_to / nullif(sum(own::INTEGER) OVER whole, 0)
            - sum((NOT own)::INTEGER) OVER up_to / nullif(sum((NOT own)::INTEGER) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (own) AS own_count, count(x) FILTER (NOT own) AS challenge_count,
       avg(x) FILTER (own) AS own_mean, avg(x) FILTER (NOT own) AS challenge_mean,
       (own_mean - challenge_mean) / nullif(sqrt((var_pop(x) FILTER (own) + var_pop(x) FILTER (NOT own)) / 2), 0)
           AS standardized_difference,
       max(abs(gap)) AS ks_distance
FROM (SELECT DISTINCT feature FROM feature_rules) LEFT JOIN shares USING (feature)
GROUP BY feature
