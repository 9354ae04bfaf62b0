-- Each item's values after ten passes of dropping those beyond four standard deviations.
-- uses: all_events
WITH RECURSIVE raw AS (
    SELECT itemid, feature, valuenum, valuenum BETWEEN valid_low AND valid_high AS plausible
    FROM all_events JOIN feature_rules USING (itemid)
    WHERE linksto = table_name AND isfinite(valuenum)
), passes AS (
    SELECT 0 AS pass, * FROM raw
    UNION ALL
    SELECT pass + 1, itemid, feature, valuenum, plausible
    FROM passes
    WHERE pass < 10
    WINDOW item AS (PARTITION BY itemid)
    QUALIFY abs(valuenum - avg(valuenum) OVER item) <= 4 * stddev_pop(valuenum) OVER item + 1e-9
), sizes AS (
    SELECT itemid, feature, pass, count(*) AS n, count(*) FILTER (plausible) AS n_plausible,
           min(valuenum) AS low, max(valuenum) AS high
    FROM passes
    GROUP BY ALL
)
SELECT itemid, feature, max(n) AS value_count, min(n) AS kept_count, count(DISTINCT n)::INTEGER - 1 AS dropping_rounds,
       max(low) AS kept_low, min(high) AS kept_high, min(n - n_plausible) AS kept_but_masked,
       max(n_plausible) - min(n_plausible) AS dropped_but_valid
FROM sizes
GROUP BY ALL
