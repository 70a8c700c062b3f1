CASE WHEN regexp_full_match($value, '\s*(NaN|[+-]?Infinity|[\d.eE+-]+)\s*')
    THEN TRY_CAST(trim($value, E' \t\r\n') AS DOUBLE)
END
