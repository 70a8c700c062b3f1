-- For each link, the key with which each child row points to the parent table.
SELECT 'order_items' AS child_table, 'orders' AS parent_table, order_id AS key
FROM $conform_order_items
UNION ALL SELECT 'order_payments', 'orders', order_id FROM $conform_order_payments
UNION ALL SELECT 'order_reviews', 'orders', order_id FROM $conform_order_reviews
UNION ALL SELECT 'order_items', 'products', product_id FROM $conform_order_items
UNION ALL SELECT 'order_items', 'sellers', seller_id FROM $conform_order_items
UNION ALL SELECT 'orders', 'customers', customer_id FROM $conform_orders
UNION ALL SELECT 'customers', 'geolocation', customer_zip_code_prefix FROM $conform_customers
UNION ALL SELECT 'sellers', 'geolocation', seller_zip_code_prefix FROM $conform_sellers
UNION ALL SELECT 'products', 'product_category_name_translation', product_category_name
FROM $conform_products
