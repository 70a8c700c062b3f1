WITH repairs AS (SELECT DISTINCT parent_table, orphan_key, parent_key FROM $orphan_key_repairs),
items AS (
    SELECT own.* REPLACE (
        coalesce(o.parent_key, order_id) AS order_id,
        coalesce(p.parent_key, product_id) AS product_id,
        coalesce(s.parent_key, seller_id) AS seller_id
    )
    FROM $conform_order_items AS own
    LEFT JOIN repairs AS o ON o.orphan_key = order_id AND o.parent_table = 'orders'
    LEFT JOIN repairs AS p ON p.orphan_key = product_id AND p.parent_table = 'products'
    LEFT JOIN repairs AS s ON s.orphan_key = seller_id AND s.parent_table = 'sellers'
),
reviews AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, order_id) AS order_id
    )
    FROM $conform_order_reviews AS own
    LEFT JOIN repairs AS fix ON fix.orphan_key = order_id AND fix.parent_table = 'orders'
),
payments AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, order_id) AS order_id
    )
    FROM $conform_order_payments AS own
    LEFT JOIN repairs AS fix ON fix.orphan_key = order_id AND fix.parent_table = 'orders'
),
all_orders AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, customer_id) AS customer_id
    )
    FROM $conform_orders AS own
    LEFT JOIN repairs AS fix ON fix.orphan_key = customer_id AND fix.parent_table = 'customers'
),
all_customers AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, customer_zip_code_prefix) AS customer_zip_code_prefix
    )
    FROM $conform_customers AS own
    LEFT JOIN repairs AS fix
        ON fix.orphan_key = customer_zip_code_prefix AND fix.parent_table = 'geolocation'
),
all_sellers AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, seller_zip_code_prefix) AS seller_zip_code_prefix
    )
    FROM $conform_sellers AS own
    LEFT JOIN repairs AS fix
        ON fix.orphan_key = seller_zip_code_prefix AND fix.parent_table = 'geolocation'
),
all_products AS (
    SELECT own.* REPLACE (
        coalesce(fix.parent_key, product_category_name) AS product_category_name
    )
    FROM $conform_products AS own
    LEFT JOIN repairs AS fix
        ON fix.orphan_key = product_category_name
        AND fix.parent_table = 'product_category_name_translation'
),
best_orders AS (
    SELECT DISTINCT ON (order_id) *
    FROM all_orders
    ORDER BY
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) DESC,
        customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
),
best_customers AS (
    SELECT DISTINCT ON (customer_id) *
    FROM all_customers
    ORDER BY
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) DESC,
        customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
),
best_sellers AS (
    SELECT DISTINCT ON (seller_id) *
    FROM all_sellers
    ORDER BY
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) DESC,
        seller_zip_code_prefix, seller_city, seller_state
),
best_products AS (
    SELECT DISTINCT ON (product_id) *
    FROM all_products
    ORDER BY
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) DESC,
        product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm
),
best_names AS (
    SELECT DISTINCT ON (product_category_name) *
    FROM $conform_category_translations
    ORDER BY
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) DESC,
        product_category_name_english
),
scores AS (SELECT order_id, avg(review_score) AS avg_review_score FROM reviews GROUP BY ALL),
paid AS (SELECT order_id, sum(payment_value) AS total_payment FROM payments GROUP BY ALL),
order_facts AS (FROM best_orders LEFT JOIN scores USING (order_id) LEFT JOIN paid USING (order_id))
SELECT
    order_id, order_item_id, customer_id, seller_id, product_id, price, product_weight_g,
    order_status, avg_review_score, total_payment, product_category_name_english,
    home.lat AS customer_lat, home.lng AS customer_lng,
    depot.lat AS seller_lat, depot.lng AS seller_lng
FROM items
LEFT JOIN order_facts USING (order_id)
LEFT JOIN best_products USING (product_id)
LEFT JOIN best_names USING (product_category_name)
LEFT JOIN best_customers USING (customer_id)
LEFT JOIN best_sellers USING (seller_id)
LEFT JOIN $zip_positions AS home ON home.zip_code_prefix = customer_zip_code_prefix
LEFT JOIN $zip_positions AS depot ON depot.zip_code_prefix = seller_zip_code_prefix
