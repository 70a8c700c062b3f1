-- Each file's records by RFC 4180, header first, as lists of values.
SELECT file_id, file_name, [
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)
    ]
    FOR record IN regexp_extract_all(text, '(?:"[^"]*"|[^\n])+')
    IF regexp_matches(record, '\S')
] AS records
FROM $file_texts
