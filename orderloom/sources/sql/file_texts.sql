-- Each file's text without a byte order mark, and with LF for every line end.
SELECT
    file_id,
    file_name,
    regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
FROM source_files
