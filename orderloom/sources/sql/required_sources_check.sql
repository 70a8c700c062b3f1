WITH deliveries AS (
    SELECT
        source_files.delivery_id,
        list_distinct(list(table_name)) AS found,
        (SELECT list(table_name) FROM $expected_columns) AS required
    FROM source_files
    LEFT JOIN $source_inventory USING (file_id)
    GROUP BY source_files.delivery_id
)
SELECT
    delivery_id,
    len([name FOR name IN required IF name IN found])::INTEGER AS found_count,
    list_sort([name FOR name IN required IF name NOT IN found]) AS missing_tables,
    list_sort([name FOR name IN found IF name NOT IN required]) AS extra_tables,
    found_count = 9 AS is_complete
FROM deliveries
