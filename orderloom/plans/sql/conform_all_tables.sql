WITH counted (table_name, reason, landed_rows, conformed_rows) AS (
    SELECT 'customers', 'customer id null',
        count(*), count(customer_id)
    FROM raw_customers
    UNION ALL
    SELECT 'geolocation', 'zip code null',
        count(*), count(geolocation_zip_code_prefix)
    FROM raw_geolocation
    UNION ALL
    SELECT 'order_items', 'order/cust/seller id null',
        count(*), count(order_id || product_id || seller_id)
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', 'order id null',
        count(*), count(order_id)
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', 'review/order id null',
        count(*), count(review_id || order_id)
    FROM raw_order_reviews
    UNION ALL
    SELECT 'orders', 'order or customer id null',
        count(*), count(order_id || customer_id)
    FROM raw_orders
    UNION ALL
    SELECT 'product_category_name_translation', 'category null',
        count(*), count(product_category_name)
    FROM raw_product_category_name_translation
    UNION ALL
    SELECT 'products', 'product id null',
        count(*), count(product_id)
    FROM raw_products
    UNION ALL
    SELECT 'sellers', 'seller id null',
        count(*), count(seller_id)
    FROM raw_sellers
)
SELECT
    table_name,
    landed_rows,
    conformed_rows,
    landed_rows - conformed_rows AS quarantined_rows,
    CASE WHEN landed_rows > conformed_rows THEN reason END AS reason
FROM counted
