-- Every stay with a known patient and admission, with its static features.
SELECT stay_id, stay.subject_id, stay.hadm_id, intime AS icu_intime, outtime AS icu_outtime,
       coalesce(contains(first_careunit, 'MICU'), false)::INTEGER AS unit1,
       coalesce(contains(first_careunit, 'SICU'), false)::INTEGER AS unit2,
       date_sub('microsecond', intime, outtime) / 3.6e9 AS iculos,
       gender,
       (year(admittime) - anchor_year + anchor_age)::INTEGER AS age,
       date_sub('microsecond', admittime, intime) / 3.6e9 AS hospadmtime
FROM icustays AS stay
JOIN patients USING (subject_id)
JOIN admissions USING (hadm_id)
