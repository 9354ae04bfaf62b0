-- Rows, stays and non-null cells of the 14 results of a run.
-- uses: icu_cohort, antibiotic_hours, vitals_hourly, labs_hourly, sepsis_onsets, sepsis_dataset
-- uses: check_label_times, check_early_labels, check_antibiotics, check_antibiotics_by_label, check_time_window
-- uses: report_summary, report_antibiotic_counts, report_top_combinations
SELECT result_name, row_count, stay_count, list_sum(filled)::BIGINT AS filled_cells
FROM (
    SELECT 'icu_cohort', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM icu_cohort
    UNION ALL
    SELECT 'antibiotic_hours', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM antibiotic_hours
    UNION ALL
    SELECT 'vitals_hourly', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM vitals_hourly
    UNION ALL
    SELECT 'labs_hourly', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM labs_hourly
    UNION ALL
    SELECT 'sepsis_onsets', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM sepsis_onsets
    UNION ALL
    SELECT 'sepsis_dataset', count(*), count(DISTINCT stay_id), [UNPACK(count(COLUMNS(*)))] FROM sepsis_dataset
    UNION ALL
    SELECT 'check_label_times', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM check_label_times
    UNION ALL
    SELECT 'check_early_labels', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM check_early_labels
    UNION ALL
    SELECT 'check_antibiotics', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM check_antibiotics
    UNION ALL
    SELECT 'check_antibiotics_by_label', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM check_antibiotics_by_label
    UNION ALL
    SELECT 'check_time_window', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM check_time_window
    UNION ALL
    SELECT 'report_summary', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM report_summary
    UNION ALL
    SELECT 'report_antibiotic_counts', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM report_antibiotic_counts
    UNION ALL
    SELECT 'report_top_combinations', count(*), NULL, [UNPACK(count(COLUMNS(*)))] FROM report_top_combinations
) AS results(result_name, row_count, stay_count, filled)
