SELECT
    * REPLACE (
        $read_double(geolocation_lat) AS geolocation_lat,
        $read_double(geolocation_lng) AS geolocation_lng
    ),
    '2023-01-01' AS loading_date
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
