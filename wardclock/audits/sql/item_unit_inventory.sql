-- The items and units in use.
-- uses: all_events
WITH inventory AS (
    SELECT table_name, itemid, coalesce(nullif(lower(trim(valueuom, ' ')), ''), '(none)') AS unit_text,
           count(*) AS row_count, count(valuenum) AS numeric_rows, count(DISTINCT subject_id) AS patient_count
    FROM all_events
    GROUP BY ALL
)
SELECT inventory.*, item_label, feature,
       if(item.itemid IS NULL, NULL, unit_text = coalesce(nullif(lower(trim(unitname, ' ')), ''), '(none)'))
           AS expected_unit
FROM inventory
LEFT JOIN item_dictionary AS item ON item.itemid = inventory.itemid
LEFT JOIN feature_rules AS rules ON rules.itemid = inventory.itemid AND rules.linksto = table_name
