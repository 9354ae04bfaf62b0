-- Every subset of a regimen that at least one in 500 treated hours contains.
-- uses: drug_hours
WITH RECURSIVE subsets AS (
    SELECT stay_id, hour, [antibiotic] AS drugs FROM drug_hours
    UNION ALL
    SELECT stay_id, hour, list_append(drugs, antibiotic)
    FROM subsets JOIN drug_hours USING (stay_id, hour)
    WHERE antibiotic > drugs[-1]
), frequent AS (
    SELECT drugs, count(*) AS hour_count, count(*) / any_value(baskets) AS hour_share
    FROM (SELECT *, (SELECT count(DISTINCT (stay_id, hour)) FROM drug_hours) AS baskets FROM subsets)
    GROUP BY drugs
    HAVING 500 * count(*) >= any_value(baskets)
)
SELECT array_to_string(whole.drugs, '; ') AS drug_set, len(whole.drugs)::INTEGER AS set_size, whole.hour_count,
       whole.hour_share, whole.hour_share / product(single.hour_share) AS lift
FROM frequent AS whole
JOIN frequent AS single ON len(single.drugs) = 1 AND list_contains(whole.drugs, single.drugs[1])
GROUP BY whole.drugs, whole.hour_count, whole.hour_share
