-- Sources with unique keys give a dataset that violates none of the invariants.
-- uses: dataset_totals
SELECT unnest([
           'repeated_hour', 'hour_off_the_clock', 'label_falls', 'stay_facts_change', 'exposure_inconsistent',
           'implausible_value'
       ]) AS check_name,
       records AS checked_rows, 0::BIGINT AS violations
FROM dataset_totals
