WITH orphans AS (
    SELECT *, count(*) AS row_count, regexp_replace(lower(key), '^[\s0]+|\s+$', '', 'g') AS core
    FROM $child_keys
    ANTI JOIN $parent_keys USING (parent_table, key)
    GROUP BY ALL
),
parents AS (
    SELECT *, regexp_replace(lower(key), '^[\s0]+|\s+$', '', 'g') AS core FROM $parent_keys
)
SELECT
    child_table, parent_table, orphans.key AS orphan_key, min(parents.key) AS parent_key, row_count
FROM orphans
JOIN parents USING (parent_table, core)
WHERE core <> ''
GROUP BY ALL
HAVING count(*) = 1
