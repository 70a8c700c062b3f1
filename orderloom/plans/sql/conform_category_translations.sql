SELECT *, '2023-01-01' AS loading_date
FROM raw_product_category_name_translation
WHERE product_category_name IS NOT NULL
