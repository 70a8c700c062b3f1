CASE WHEN isfinite($value) THEN $value::DOUBLE END
