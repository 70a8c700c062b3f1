SELECT delivery_id, table_name, file_id
FROM $source_inventory
JOIN $required_sources_check USING (delivery_id)
WHERE is_chosen AND is_complete
