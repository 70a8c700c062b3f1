SELECT
    category,
    (row_number() OVER by_units)::INTEGER AS sales_rank,
    product_id,
    count(*) AS units,
    count(DISTINCT seller_id) AS seller_count,
    sum($finite(price)) AS revenue
FROM $conform_order_items
JOIN $product_categories USING (product_id)
WHERE category IS NOT NULL
GROUP BY category, product_id
WINDOW by_units AS (PARTITION BY category ORDER BY count(*) DESC, product_id)
QUALIFY sales_rank <= 10
