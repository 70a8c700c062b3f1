WITH facts AS $fact_order_items,
scores AS (
    SELECT seller_id, avg(avg_review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM facts)
    JOIN $review_rollup USING (order_id)
    GROUP BY ALL
)
SELECT
    seller_id,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count,
    sum($finite(price)) AS revenue,
    avg((order_delivered_carrier_date > shipping_limit_date)::INTEGER) AS late_handover_share,
    any_value(score) AS avg_review_score
FROM facts
LEFT JOIN scores USING (seller_id)
GROUP BY ALL
