-- Each record as a map from header name to value. Only well-formed quoting is stated.
SELECT
    file_id,
    file_name,
    map_from_entries([
        (name, nullif(fields[list_position(column_names, name)], ''))
        FOR name IN list_distinct(column_names)
    ]) AS record
FROM (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
            ELSE field
        END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS fields
    FROM (SELECT * EXCLUDE (body), unnest(body) AS line FROM $file_lines)
)
