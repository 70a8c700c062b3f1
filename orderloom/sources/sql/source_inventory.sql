SELECT *, file_id = max(file_id) OVER (PARTITION BY delivery_id, table_name) AS is_chosen
FROM (
    SELECT
        file_id, delivery_id, file_name,
        CASE WHEN contains(file_name, 'shop') THEN replace(file_name, '_dataset.csv', '')
            ELSE 'shop_' || replace(replace(file_name, '_dataset.csv', ''), '.csv', '')
        END AS table_name
    FROM source_files
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND file_name NOT LIKE '.%'
)
