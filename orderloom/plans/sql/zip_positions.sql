SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    count(*) AS point_count,
    count(*) FILTER (is_valid) AS valid_count,
    avg(geolocation_lat) FILTER (is_valid) AS lat,
    avg(geolocation_lng) FILTER (is_valid) AS lng
FROM (
    SELECT *, abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 AS is_valid
    FROM $conform_geolocation
)
GROUP BY ALL
