SELECT
    $month_of(order_purchase_timestamp) AS purchase_month,
    category,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    sum($finite(price)) AS revenue,
    sum($finite(freight_value)) AS freight,
    avg($finite(price)) AS avg_price
FROM $fact_order_items
LEFT JOIN (
    SELECT product_id, min(product_category_name_english) AS category FROM $dim_product GROUP BY ALL
) USING (product_id)
GROUP BY ALL
