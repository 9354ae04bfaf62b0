-- The dataset with each row's rank in the published order.
-- uses: sepsis_dataset
SELECT *, row_number() OVER (ORDER BY subject_id, stay_id, hour) AS stored_position FROM sepsis_dataset
