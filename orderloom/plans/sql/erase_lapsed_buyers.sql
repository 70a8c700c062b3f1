WITH lapsed AS (
    SELECT customer_unique_id
    FROM raw_customers
    JOIN raw_orders USING (customer_id)
    GROUP BY ALL
    HAVING max($read_timestamp(order_purchase_timestamp)) < '2021-07-01'
),
accounts AS (SELECT customer_id FROM raw_customers SEMI JOIN lapsed USING (customer_unique_id)),
bought AS (SELECT order_id FROM raw_orders SEMI JOIN accounts USING (customer_id)),
landed(table_name, customer_unique_id, customer_id, order_id, lacks_key) AS (
    SELECT 'customers', customer_unique_id, customer_id, NULL,
        customer_id IS NULL
    FROM raw_customers
    UNION ALL
    SELECT 'geolocation', NULL, NULL, NULL,
        geolocation_zip_code_prefix IS NULL
    FROM raw_geolocation
    UNION ALL
    SELECT 'order_items', NULL, NULL, order_id,
        order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', NULL, NULL, order_id,
        order_id IS NULL
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', NULL, NULL, order_id,
        review_id IS NULL OR order_id IS NULL
    FROM raw_order_reviews
    UNION ALL
    SELECT 'orders', NULL, customer_id, order_id,
        order_id IS NULL OR customer_id IS NULL
    FROM raw_orders
    UNION ALL
    SELECT 'product_category_name_translation', NULL, NULL, NULL,
        product_category_name IS NULL
    FROM raw_product_category_name_translation
    UNION ALL
    SELECT 'products', NULL, NULL, NULL,
        product_id IS NULL
    FROM raw_products
    UNION ALL
    SELECT 'sellers', NULL, NULL, NULL,
        seller_id IS NULL
    FROM raw_sellers
),
stored AS (
    SELECT unnest(['landing', if(lacks_key, 'quarantine', 'conformed')]) AS layer,
        * EXCLUDE (lacks_key)
    FROM landed
    UNION ALL
    SELECT 'star', 'fact_order_items', NULL, customer_id, order_id FROM $fact_order_items
    UNION ALL
    SELECT 'star', 'fact_orders', NULL, customer_id, order_id FROM $fact_orders
    UNION ALL
    SELECT 'star', 'dim_customer', customer_unique_id, customer_id, NULL FROM $dim_customer
    UNION ALL
    SELECT 'star', 'dim_seller', NULL, NULL, NULL FROM $dim_seller
    UNION ALL
    SELECT 'star', 'dim_product', NULL, NULL, NULL FROM $dim_product
),
counts AS (
    SELECT
        layer,
        table_name,
        count(*) AS rows_before,
        count(*) FILTER ((
            customer_unique_id IN (FROM lapsed)
            OR customer_id IN (FROM accounts)
            OR order_id IN (FROM bought)
        ) IS NOT TRUE) AS rows_after
    FROM stored
    GROUP BY ALL
),
all_tables AS (
    SELECT unnest(['landing', 'quarantine', 'conformed']) AS layer, table_name
    FROM $conform_all_tables
    UNION ALL
    SELECT 'star', unnest([
        'fact_order_items', 'fact_orders', 'dim_customer', 'dim_seller', 'dim_product'
    ])
)
SELECT
    layer,
    table_name,
    coalesce(rows_before, 0) AS rows_before,
    coalesce(rows_after, 0) AS rows_after
FROM all_tables
LEFT JOIN counts USING (layer, table_name)
