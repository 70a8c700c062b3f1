WITH all_rows (table_name, missing_keys) AS (
    SELECT 'customers', concat_ws(',',
        if(customer_id IS NULL, 'customer_id', NULL)
    ) FROM raw_customers
    UNION ALL
    SELECT 'geolocation', concat_ws(',',
        if(geolocation_zip_code_prefix IS NULL, 'geolocation_zip_code_prefix', NULL)
    ) FROM raw_geolocation
    UNION ALL
    SELECT 'order_items', concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(seller_id IS NULL, 'seller_id', NULL)
    ) FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL)
    ) FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', concat_ws(',',
        if(review_id IS NULL, 'review_id', NULL),
        if(order_id IS NULL, 'order_id', NULL)
    ) FROM raw_order_reviews
    UNION ALL
    SELECT 'orders', concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL)
    ) FROM raw_orders
    UNION ALL
    SELECT 'product_category_name_translation', concat_ws(',',
        if(product_category_name IS NULL, 'product_category_name', NULL)
    ) FROM raw_product_category_name_translation
    UNION ALL
    SELECT 'products', concat_ws(',',
        if(product_id IS NULL, 'product_id', NULL)
    ) FROM raw_products
    UNION ALL
    SELECT 'sellers', concat_ws(',',
        if(seller_id IS NULL, 'seller_id', NULL)
    ) FROM raw_sellers
)
SELECT
    table_name,
    missing_keys,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM all_rows
GROUP BY table_name, missing_keys
QUALIFY missing_keys <> ''
