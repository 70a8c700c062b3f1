WITH sightings AS (
    SELECT
        customer_unique_id, order_id, order_purchase_timestamp AS seen_at,
        customer_zip_code_prefix, customer_city, customer_state
    FROM $conform_orders
    JOIN raw_customers USING (customer_id)
    WHERE seen_at IS NOT NULL
        AND customer_unique_id IS NOT NULL
        AND customer_zip_code_prefix IS NOT NULL
),
moments AS (
    SELECT *, ltrim(customer_zip_code_prefix, '0') AS area
    FROM sightings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id, seen_at
        ORDER BY customer_zip_code_prefix, customer_city NULLS LAST, customer_state NULLS LAST
    )
),
moves AS (
    SELECT *
    FROM moments
    QUALIFY area IS DISTINCT FROM lag(area) OVER (PARTITION BY customer_unique_id ORDER BY seen_at)
),
periods AS (
    SELECT
        customer_unique_id,
        (row_number() OVER in_time)::INTEGER AS version,
        customer_zip_code_prefix, customer_city, customer_state,
        seen_at AS valid_from,
        lead(seen_at) OVER in_time AS valid_to
    FROM moves
    WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY seen_at)
)
SELECT periods.*, valid_to IS NULL AS is_current, count(DISTINCT order_id) AS order_count
FROM periods
JOIN sightings USING (customer_unique_id)
WHERE seen_at >= valid_from AND (seen_at < valid_to OR valid_to IS NULL)
GROUP BY ALL
