-- The hours in which a stay's set of drugs differs from the hour before.
-- uses: icu_cohort, stay_regimens
WITH grid AS (
    SELECT stay_id, unnest(generate_series(date_trunc('hour', icu_intime), icu_outtime, INTERVAL 1 HOUR)) AS hour
    FROM icu_cohort
), steps AS (
    SELECT stay_id, hour, coalesce(regimen, []) AS drugs,
           coalesce(lag(regimen) OVER (PARTITION BY stay_id ORDER BY hour), []) AS earlier
    FROM grid LEFT JOIN stay_regimens USING (stay_id, hour)
), changes AS (
    SELECT *, [d FOR d IN drugs IF NOT list_contains(earlier, d)] AS added,
           [d FOR d IN earlier IF NOT list_contains(drugs, d)] AS ended
    FROM steps
    WHERE drugs != earlier
)
SELECT stay_id, hour,
       CASE WHEN earlier = [] THEN 'start' WHEN drugs = [] THEN 'stop'
            WHEN ended = [] THEN 'widen' WHEN added = [] THEN 'narrow' ELSE 'switch' END AS change_kind,
       if(added = [], NULL, array_to_string(added, '; ')) AS started,
       if(ended = [], NULL, array_to_string(ended, '; ')) AS stopped,
       len(drugs)::INTEGER AS regimen_size
FROM changes
