WITH addresses (state, city) AS (
    SELECT customer_state, customer_city FROM $conform_customers
    UNION ALL
    SELECT seller_state, seller_city FROM $conform_sellers
    UNION ALL
    SELECT geolocation_state, geolocation_city FROM $conform_geolocation
),
spellings AS (
    SELECT
        state,
        city,
        count(*) AS row_count,
        trim(regexp_replace(lower(strip_accents(city)), '[\s\v]+', ' ', 'g'), ' ') AS city_key
    FROM addresses
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    first(city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, city) AS standard_city
FROM spellings
