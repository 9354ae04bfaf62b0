-- How well the three pressures fit together, as mapped and with two of them exchanged.
-- uses: vitals_hourly
WITH pressures AS (
    SELECT mapping, sbp, if(mapping = 'as_given', "map", dbp) AS middle, if(mapping = 'as_given', dbp, "map") AS low
    FROM (VALUES ('as_given'), ('exchanged')) AS mappings(mapping) LEFT JOIN vitals_hourly ON true
)
SELECT mapping, count(sbp + middle + low) AS complete_hours,
       count(*) FILTER (low <= middle AND middle <= sbp) AS ordered_hours,
       avg(abs(middle - (sbp + 2 * low) / 3)) AS mean_formula_error,
       count(sbp + low) FILTER (middle IS NULL) AS fillable_hours
FROM pressures
GROUP BY ALL
