CASE WHEN regexp_full_match($value, '\s*[+-]?(\d+\.?|\d*\.\d+)\s*')
    THEN TRY_CAST(regexp_replace($value, '^\s*([+-]?)(\d*)(\.\d*)?\s*$', '\10\2') AS INTEGER)
END
