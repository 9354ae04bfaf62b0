-- The rows in which the custom dataset differs from the standard one. Only three columns can differ.
-- uses: sepsis_dataset, sepsis_dataset_custom
SELECT stay_id, hour,
       CASE WHEN a.stay_id IS NULL THEN 'added' WHEN b.stay_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       if(change_kind = 'changed', concat_ws(',',
           if(abs(a.dbp - b.dbp) > 1e-9 OR (a.dbp IS NULL) != (b.dbp IS NULL), 'dbp', NULL),
           if(abs(a."map" - b."map") > 1e-9 OR (a."map" IS NULL) != (b."map" IS NULL), 'map', NULL),
           if(a.sepsislabel != b.sepsislabel, 'sepsislabel', NULL)
       ), NULL) AS changed_columns,
       a.sepsislabel AS old_label, b.sepsislabel AS new_label
FROM sepsis_dataset AS a FULL JOIN sepsis_dataset_custom AS b USING (stay_id, hour)
WHERE changed_columns IS DISTINCT FROM ''
