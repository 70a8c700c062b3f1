SELECT
    file_id,
    table_name,
    len(records[2:]) AS record_count,
    len([1 FOR fields IN records[2:] IF len(fields) < len(records[1])]) AS short_records,
    len([1 FOR fields IN records[2:] IF len(fields) > len(records[1])]) AS long_records,
    len([
        1 FOR fields IN records[2:] IF contains(array_to_string(fields, ''), chr(10))
    ]) AS multiline_records
FROM $source_inventory
JOIN $multi_line_records USING (file_id)
