SELECT
    delivery_id, table_name, file_id, column_names,
    len(body) AS row_count,
    '2023-02-01' AS loading_date
FROM $accepted_files
JOIN $file_lines USING (file_id)
