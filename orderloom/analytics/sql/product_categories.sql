SELECT product_id, min(product_category_name) AS category
FROM $conform_products
GROUP BY ALL
