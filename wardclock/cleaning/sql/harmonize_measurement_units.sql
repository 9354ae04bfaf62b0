-- Each usable event in the standard unit of its family, and each other one with its reason.
-- uses: converted_events
SELECT linksto AS table_name, subject_id, charttime, itemid, valuenum, valueuom, outcome,
       if(family IS NULL, expected_value, (expected_value - zero) / per_standard) AS standard_value,
       if(expected_value IS NULL, NULL, coalesce(family, unitname)) AS standard_unit
FROM converted_events
