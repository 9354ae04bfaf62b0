-- Each written drug name with the commonest spelling that a chain of close names leads to, from comparing all pairs.
-- uses: drug_hours
WITH RECURSIVE written AS (
    SELECT orders.antibiotic, lower(trim(orders.antibiotic, ' ')) AS normal_name, count(*) AS order_count
    FROM antibiotic AS orders
    WHERE orders.antibiotic IS NOT NULL
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits in bytes, so the characters of a pair are first numbered with one byte each.
    SELECT DISTINCT one.normal_name, other.normal_name AS linked_name,
           array_to_string(list_sort(list_distinct(string_split(one.normal_name || linked_name, ''))), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM written AS one, written AS other
    WHERE one.normal_name != other.normal_name
), links AS (
    SELECT normal_name, linked_name
    FROM pairs
    WHERE levenshtein(translate(normal_name, letters, bytes), translate(linked_name, letters, bytes))
          <= least(2, greatest(length(normal_name), length(linked_name)) / 5)
), reached AS (
    SELECT normal_name AS origin, normal_name FROM written
    UNION
    SELECT origin, linked_name FROM reached JOIN links USING (normal_name)
), spellings AS (
    SELECT origin, written.* FROM reached JOIN written USING (normal_name)
)
SELECT own.antibiotic, normal_name,
       (SELECT first(antibiotic ORDER BY order_count DESC, antibiotic) FROM spellings WHERE origin = own.normal_name)
           AS resolved_name,
       order_count,
       (SELECT count(*) FROM links WHERE normal_name = own.normal_name) AS link_count,
       (SELECT count(*) FROM drug_hours WHERE antibiotic = own.antibiotic) AS name_hours,
       (SELECT count(DISTINCT (stay_id, hour)) FROM drug_hours JOIN spellings USING (antibiotic)
        WHERE origin = own.normal_name) AS drug_hours
FROM written AS own
