-- Stay weights after 20 sweeps of fitting gender, on even steps, and age band, on odd ones.
-- uses: icu_cohort, load_challenge_files
WITH RECURSIVE people AS (
    SELECT stay_id, gender IS NOT DISTINCT FROM 'M' AS is_male, age::DOUBLE AS age FROM icu_cohort
    UNION ALL
    SELECT NULL, gender IS NOT DISTINCT FROM 1, age
    FROM load_challenge_files
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name) AND age IS NOT NULL
), banded AS (
    SELECT stay_id, is_male, 1 + (age >= 45)::INTEGER + (age >= 65)::INTEGER + (age >= 80)::INTEGER AS age_band,
           [is_male::VARCHAR, age_band::VARCHAR] AS categories
    FROM people
), targets AS (
    SELECT category, count(*) / (SELECT count(*) FROM banded WHERE stay_id IS NULL) AS target_share
    FROM (SELECT unnest(categories) AS category FROM banded WHERE stay_id IS NULL)
    GROUP BY category
), fitting AS (
    SELECT 0 AS step, *, 1::DOUBLE AS stay_weight FROM banded WHERE stay_id IS NOT NULL
    UNION ALL
    SELECT step + 1, stay_id, is_male, age_band, categories,
           stay_weight * coalesce(target_share * count(*) OVER () / sum(stay_weight) OVER (PARTITION BY category), 1)
    FROM fitting LEFT JOIN targets ON category = categories[1 + step % 2]
    WHERE step < 40
)
SELECT stay_id, is_male, age_band, stay_weight FROM fitting WHERE step = 40
