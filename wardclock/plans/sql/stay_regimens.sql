-- The sorted, distinct drug names of each covered hour of any stay.
-- uses: overlapping_orders
SELECT stay_id, hour, list_sort(list_distinct(list(antibiotic))) AS regimen,
       len(regimen) AS antibiotic_count,
       if(len(regimen) > 0, array_to_string(regimen, '; '), NULL) AS antibiotics_used
FROM (SELECT stay_id, antibiotic, unnest(covered) AS hour FROM overlapping_orders)
GROUP BY stay_id, hour
