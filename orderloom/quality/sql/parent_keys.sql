-- The keys of the tables that links point to, with their number of rows.
SELECT parent_table, key, count(*) AS matches
FROM (
    SELECT 'orders' AS parent_table, order_id AS key FROM $conform_orders
    UNION ALL SELECT 'products', product_id FROM $conform_products
    UNION ALL SELECT 'sellers', seller_id FROM $conform_sellers
    UNION ALL SELECT 'customers', customer_id FROM $conform_customers
    UNION ALL SELECT 'geolocation', geolocation_zip_code_prefix FROM $conform_geolocation
    UNION ALL SELECT 'product_category_name_translation', product_category_name
    FROM $conform_category_translations
)
GROUP BY ALL
