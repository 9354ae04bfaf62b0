-- Row and null counts of every column that the extraction needs.
WITH counts AS (
    SELECT 'icustays' AS table_name, count(*) AS row_count,
           count(COLUMNS(['stay_id', 'subject_id', 'hadm_id', 'first_careunit', 'intime', 'outtime']))
    FROM icustays
    UNION ALL BY NAME
    SELECT 'patients' AS table_name, count(*) AS row_count,
           count(COLUMNS(['subject_id', 'gender', 'anchor_age', 'anchor_year']))
    FROM patients
    UNION ALL BY NAME
    SELECT 'admissions' AS table_name, count(*) AS row_count, count(COLUMNS(['hadm_id', 'admittime']))
    FROM admissions
    UNION ALL BY NAME
    SELECT 'chartevents' AS table_name, count(*) AS row_count,
           count(COLUMNS(['stay_id', 'charttime', 'itemid', 'valuenum']))
    FROM chartevents
    UNION ALL BY NAME
    SELECT 'labevents' AS table_name, count(*) AS row_count,
           count(COLUMNS(['subject_id', 'hadm_id', 'charttime', 'itemid', 'valuenum']))
    FROM labevents
    UNION ALL BY NAME
    SELECT 'antibiotic' AS table_name, count(*) AS row_count,
           count(COLUMNS(['stay_id', 'antibiotic', 'starttime', 'stoptime']))
    FROM antibiotic
    UNION ALL BY NAME
    SELECT 'sepsis3' AS table_name, count(*) AS row_count,
           count(COLUMNS(['stay_id', 'suspected_infection_time', 'sofa_time', 'sepsis3']))
    FROM sepsis3
)
SELECT table_name, column_name,
       CASE WHEN column_name LIKE '%id' THEN 'bigint'
            WHEN column_name LIKE '%time' THEN 'timestamp_ntz'
            WHEN column_name LIKE 'anchor%' THEN 'int'
            WHEN column_name = 'valuenum' THEN 'double'
            WHEN column_name = 'sepsis3' THEN 'boolean'
            ELSE 'string' END AS data_type,
       row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
