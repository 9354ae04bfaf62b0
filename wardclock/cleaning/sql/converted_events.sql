-- Every event with a rule and a number, with the outcome of converting it to its item's expected unit.
WITH units(unit, family, per_standard, zero) AS (
    FROM (VALUES ('°c', '°C', 1e0, 0), ('°f', '°C', 1.8e0, 32), ('kpa', 'kPa', 1e0, 0), ('mmhg', 'kPa', 7.50062e0, 0))
    UNION ALL
    SELECT mass || '/' || volume, 'g/L', per_gram / per_litre, 0
    FROM (VALUES ('g', 1e0), ('mg', 1e3), ('ug', 1e6), ('ng', 1e9)) AS masses(mass, per_gram),
         (VALUES ('l', 1e0), ('dl', 1e1), ('ml', 1e3)) AS volumes(volume, per_litre)
), events AS (
    SELECT 'chartevents' AS linksto, stay_id, NULL AS hadm_id, subject_id, charttime, itemid, valuenum, valueuom
    FROM chartevents
    UNION ALL
    SELECT 'labevents', NULL, hadm_id, subject_id, charttime, itemid, valuenum, valueuom FROM labevents
)
SELECT events.*, unitname, wanted.family, wanted.per_standard, wanted.zero,
       lower(trim(valueuom, ' ')) = lower(trim(unitname, ' ')) AS same_unit,
       if(same_unit, valuenum, (valuenum - given.zero) / given.per_standard * wanted.per_standard + wanted.zero)
           AS plain,
       CASE WHEN feature = 'fio2' AND same_unit THEN 100 * valuenum
            WHEN feature = 'fio2'
                THEN (100 * valuenum - given.zero) / given.per_standard * wanted.per_standard + wanted.zero
            WHEN feature = 'temp' AND given.unit = '°c' THEN (valuenum - 32) / 1.8 * wanted.per_standard + wanted.zero
            WHEN feature = 'temp' AND given.unit = '°f' THEN valuenum * wanted.per_standard + wanted.zero END AS mended,
       CASE WHEN coalesce(trim(valueuom, ' '), '') = '' OR coalesce(trim(unitname, ' '), '') = '' THEN 'no_unit'
            WHEN NOT same_unit AND (given.family = wanted.family) IS NOT TRUE THEN 'inconvertible'
            WHEN plain BETWEEN valid_low - 1e-9 AND valid_high + 1e-9 THEN 'valid'
            WHEN mended BETWEEN valid_low - 1e-9 AND valid_high + 1e-9 THEN 'rescaled'
            ELSE 'out_of_range' END AS outcome,
       CASE outcome WHEN 'valid' THEN plain WHEN 'rescaled' THEN mended END AS expected_value
FROM events
JOIN feature_rules USING (linksto, itemid)
LEFT JOIN item_dictionary USING (itemid)
LEFT JOIN units AS given ON given.unit = lower(trim(valueuom, ' '))
LEFT JOIN units AS wanted ON wanted.unit = lower(trim(unitname, ' '))
WHERE valuenum IS NOT NULL
