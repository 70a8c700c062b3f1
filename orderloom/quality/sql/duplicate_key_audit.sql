WITH all_rows (table_name, key, whole_row) AS (
    SELECT 'customers', [customer_id], [*COLUMNS(*)]
    FROM raw_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'geolocation', [geolocation_zip_code_prefix], [*COLUMNS(*)]
    FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
    UNION ALL
    SELECT 'order_items', [order_id, order_item_id], [*COLUMNS(*)]
    FROM raw_order_items WHERE order_id || product_id || seller_id IS NOT NULL
    UNION ALL
    SELECT 'order_payments', [order_id, payment_sequential], [*COLUMNS(*)]
    FROM raw_order_payments WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'order_reviews', [review_id], [*COLUMNS(*)]
    FROM raw_order_reviews WHERE review_id || order_id IS NOT NULL
    UNION ALL
    SELECT 'orders', [order_id], [*COLUMNS(*)]
    FROM raw_orders WHERE order_id || customer_id IS NOT NULL
    UNION ALL
    SELECT 'product_category_name_translation', [product_category_name], [*COLUMNS(*)]
    FROM raw_product_category_name_translation WHERE product_category_name IS NOT NULL
    UNION ALL
    SELECT 'products', [product_id], [*COLUMNS(*)]
    FROM raw_products WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'sellers', [seller_id], [*COLUMNS(*)]
    FROM raw_sellers WHERE seller_id IS NOT NULL
),
keys AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT whole_row) AS variants
    FROM all_rows
    GROUP BY table_name, key
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM (SELECT table_name[6:] AS table_name FROM $expected_columns)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
