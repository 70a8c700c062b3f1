CASE
    WHEN regexp_full_match($value, '\s*\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?\s*')
        THEN TRY_CAST(trim($value, E' \t\r\n') AS TIMESTAMP)
    WHEN regexp_full_match($value, '\s*\d{4}-\d\d-\d\d[ T][\d:.]+(Z|[+-][\d:]+)\s*')
        THEN make_timestamp(epoch_us(TRY_CAST(trim($value, E' \t\r\n') AS TIMESTAMPTZ)))
END
