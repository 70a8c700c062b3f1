WITH positions AS MATERIALIZED (SELECT * FROM $zip_positions WHERE lat IS NOT NULL),
prefixes AS (
    SELECT
        customer_zip_code_prefix,
        count(DISTINCT customer_id) AS customer_count,
        lat AS lat_a,
        lng AS lng_a
    FROM $conform_customers
    JOIN positions ON customer_zip_code_prefix = zip_code_prefix
    GROUP BY ALL
),
sites AS (
    SELECT seller_id, lat AS lat_b, lng AS lng_b
    FROM $conform_sellers
    JOIN positions ON seller_zip_code_prefix = zip_code_prefix
),
served AS (
    SELECT *, (SELECT min({'km': $distance_km, 'id': seller_id}) FROM sites) AS nearest
    FROM prefixes
)
SELECT customer_zip_code_prefix, customer_count, nearest.id AS seller_id, nearest.km AS distance_km
FROM served
WHERE nearest IS NOT NULL
