-- Violations of twelve assumptions about the sources.
WITH verdicts AS (
    SELECT unnest([
        {'name': 'stay_without_patient', 'broken': subject_id NOT IN (SELECT subject_id FROM patients)},
        {'name': 'stay_without_admission', 'broken': hadm_id NOT IN (SELECT hadm_id FROM admissions)},
        {'name': 'stay_time_missing', 'broken': intime IS NULL OR outtime IS NULL},
        {'name': 'stay_inverted', 'broken': outtime < intime},
        {'name': 'stay_overlap', 'broken': EXISTS (
            SELECT 1 FROM icustays AS other
            WHERE other.hadm_id = stay.hadm_id AND other.stay_id != stay.stay_id
              AND other.intime <= other.outtime AND stay.intime <= stay.outtime
              AND other.intime <= stay.outtime AND stay.intime <= other.outtime)}
    ]) AS verdict FROM icustays AS stay
    UNION ALL SELECT unnest([
        {'name': 'chart_without_stay', 'broken': stay_id NOT IN (SELECT stay_id FROM icustays)},
        {'name': 'chart_repeat', 'broken': copy_no > 1}
    ]) FROM (
        SELECT stay_id, row_number() OVER (PARTITION BY stay_id, charttime, itemid, valuenum) AS copy_no
        FROM chartevents
    )
    UNION ALL SELECT unnest([
        {'name': 'lab_unlinked', 'broken': admissions.hadm_id IS NULL},
        {'name': 'lab_wrong_patient', 'broken': labevents.subject_id != admissions.subject_id}
    ]) FROM labevents LEFT JOIN admissions USING (hadm_id)
    UNION ALL SELECT unnest([
        {'name': 'order_without_stay', 'broken': stay_id IS NULL OR stay_id NOT IN (SELECT stay_id FROM icustays)},
        {'name': 'order_inverted', 'broken': stoptime < starttime}
    ]) FROM antibiotic
    UNION ALL SELECT {'name': 'onset_without_stay', 'broken': stay_id NOT IN (SELECT stay_id FROM icustays)}
    FROM sepsis3
), checks AS (
    SELECT unnest([
        'stay_without_patient', 'stay_without_admission', 'stay_time_missing', 'stay_inverted', 'stay_overlap',
        'chart_without_stay', 'chart_repeat', 'lab_unlinked', 'lab_wrong_patient', 'order_without_stay',
        'order_inverted', 'onset_without_stay'
    ]) AS check_name
)
SELECT check_name, count(verdict) AS checked_rows, count(*) FILTER (verdict.broken) AS violations
FROM checks LEFT JOIN verdicts ON verdict.name = check_name
GROUP BY ALL
