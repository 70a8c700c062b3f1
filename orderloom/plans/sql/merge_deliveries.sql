-- The item facts, with each id's records from its latest delivery in place of its exported rows.
WITH pooled AS (
    SELECT delivery_id, table_name, record
    FROM $accepted_files
    JOIN $single_line_records USING (file_id)
),
new_orders AS (
    SELECT
        record['order_id'] AS order_id, record['customer_id'] AS customer_id,
        record['order_status'], record['order_purchase_timestamp'], record['order_approved_at'],
        record['order_delivered_carrier_date'], record['order_delivered_customer_date'],
        record['order_estimated_delivery_date']
    FROM pooled
    WHERE table_name = 'shop_orders'
        AND order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY order_id)
),
merged_orders AS (
    FROM raw_orders ANTI JOIN new_orders USING (order_id) UNION ALL FROM new_orders
),
new_order_items AS (
    SELECT
        record['order_id'] AS order_id, record['order_item_id'], record['product_id'] AS product_id,
        record['seller_id'] AS seller_id, record['shipping_limit_date'], record['price'],
        record['freight_value']
    FROM pooled
    WHERE table_name = 'shop_order_items'
        AND order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY order_id)
),
merged_order_items AS (
    FROM raw_order_items ANTI JOIN new_order_items USING (order_id) UNION ALL FROM new_order_items
),
new_products AS (
    SELECT
        record['product_id'] AS product_id, record['product_category_name'],
        record['product_name_lenght'], record['product_description_lenght'],
        record['product_photos_qty'], record['product_weight_g'], record['product_length_cm'],
        record['product_height_cm'], record['product_width_cm']
    FROM pooled
    WHERE table_name = 'shop_products'
        AND product_id IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY product_id)
),
merged_products AS (
    FROM raw_products ANTI JOIN new_products USING (product_id) UNION ALL FROM new_products
)
FROM (
    WITH raw_orders AS (FROM merged_orders),
    raw_order_items AS (FROM merged_order_items),
    raw_products AS (FROM merged_products)
    FROM $fact_order_items
)
