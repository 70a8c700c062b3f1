WITH headers AS (
    SELECT *, [
        list_position(column_names, name) FOR name IN expected IF name IN column_names
    ] AS positions
    FROM $source_inventory
    JOIN $expected_columns USING (table_name)
    JOIN $file_lines USING (file_id, file_name)
    WHERE is_chosen
)
SELECT
    file_id, delivery_id, table_name,
    list_sort([name FOR name IN expected IF name NOT IN column_names]) AS missing_columns,
    list_sort([
        name FOR name IN list_distinct(column_names) IF name NOT IN expected
    ]) AS extra_columns,
    positions <> list_sort(positions) AS is_reordered
FROM headers
