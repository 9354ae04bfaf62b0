-- The dataset with one row per stay, hour and feature, nulls included.
-- uses: sepsis_dataset
SELECT stay_id, hour, sepsislabel, feature, cell
FROM sepsis_dataset
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (
    subject_id, hadm_id, stay_id, gender, age, unit1, unit2, hospadmtime, iculos, hour,
    antibiotic_flag, antibiotic_count, antibiotics_used, sepsislabel
))))
