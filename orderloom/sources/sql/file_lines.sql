SELECT
    file_id,
    file_name,
    coalesce([
        regexp_replace(name, '^"(.*)"$', '\1')
        FOR name IN regexp_extract_all(',' || lines[1], ',("[^"]*"|[^,]*)', 1)
    ], []) AS column_names,
    lines[2:] AS body
FROM (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '\S')] AS lines
    FROM $file_texts
)
