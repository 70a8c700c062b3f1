SELECT
    'shop_' || table_name[5:] AS table_name,
    list(column_name ORDER BY ordinal_position) AS expected
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
GROUP BY ALL
