SELECT
    table_name,
    strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS loading_date,
    count(*) AS file_count,
    sum(len(body))::BIGINT AS row_count
FROM source_files
JOIN $source_inventory USING (file_id)
JOIN $file_lines USING (file_id)
GROUP BY ALL
