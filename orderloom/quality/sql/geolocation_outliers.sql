WITH points AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        geolocation_lat AS lat_a,
        geolocation_lng AS lng_a,
        median(geolocation_lat) OVER prefix AS lat_b,
        median(geolocation_lng) OVER prefix AS lng_b
    FROM $conform_geolocation
    WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    WINDOW prefix AS (PARTITION BY geolocation_zip_code_prefix)
    QUALIFY count(*) OVER prefix >= 3
)
SELECT
    zip_code_prefix, lat_a AS lat, lng_a AS lng, lat_b AS median_lat, lng_b AS median_lng,
    $distance_km AS distance_km
FROM points
WHERE distance_km > 50
