-- Pearson's coefficient of every two features over the hours that have both.
-- uses: dataset_cells
WITH features AS (
    SELECT DISTINCT feature FROM feature_rules
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, corr(a.cell, b.cell) AS r,
           least(max(a.cell) - min(a.cell), max(b.cell) - min(b.cell)) AS narrower_span
    FROM dataset_cells AS a JOIN dataset_cells AS b USING (stay_id, hour)
    WHERE a.cell IS NOT NULL AND b.cell IS NOT NULL
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS pair_count,
       if(n >= 3 AND narrower_span > 1e-9, r, NULL) AS correlation
FROM features AS a
JOIN features AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
