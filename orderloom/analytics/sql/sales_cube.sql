SELECT
    grouping(purchase_year, customer_state, category)::INTEGER AS rolled_up,
    purchase_year,
    customer_state,
    category,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    sum($finite(price)) AS revenue
FROM (SELECT *, year(order_purchase_timestamp)::INTEGER AS purchase_year FROM $fact_order_items)
LEFT JOIN $customer_attributes USING (customer_id)
LEFT JOIN $product_categories USING (product_id)
GROUP BY CUBE (purchase_year, customer_state, category)
HAVING count(*) > 0
