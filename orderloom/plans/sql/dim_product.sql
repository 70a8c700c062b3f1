SELECT
    product_id, product_category_name, product_category_name_english,
    products.* EXCLUDE (product_id, product_category_name, loading_date)
FROM $conform_products AS products
LEFT JOIN $conform_category_translations USING (product_category_name)
