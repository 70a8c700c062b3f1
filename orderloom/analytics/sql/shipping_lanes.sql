WITH origins AS (
    SELECT seller_id, min(seller_state) AS seller_state, min(seller_zip_code_prefix) AS prefix
    FROM $conform_sellers
    GROUP BY ALL
),
positions AS $zip_positions,
routes AS (
    SELECT
        seller_state, customer_state, freight_value,
        a.lat AS lat_a, a.lng AS lng_a, b.lat AS lat_b, b.lng AS lng_b
    FROM $fact_order_items
    LEFT JOIN origins USING (seller_id)
    LEFT JOIN $customer_attributes USING (customer_id)
    LEFT JOIN positions AS a ON a.zip_code_prefix = origins.prefix
    LEFT JOIN positions AS b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT
    seller_state,
    customer_state,
    count(*) AS units,
    count(lat_a + lat_b) AS located_units,
    avg($distance_km) AS avg_distance_km,
    avg($finite(freight_value)) AS avg_freight
FROM routes
GROUP BY ALL
