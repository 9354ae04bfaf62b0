-- Both event tables, stacked.
SELECT 'chartevents' AS table_name, itemid, subject_id, charttime, valuenum, valueuom FROM chartevents
UNION ALL
SELECT 'labevents', itemid, subject_id, charttime, valuenum, valueuom FROM labevents
