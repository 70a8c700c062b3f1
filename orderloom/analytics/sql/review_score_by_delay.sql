SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS days_late,
    count(*) AS order_rows,
    count(avg_review_score) AS scored_rows,
    avg(avg_review_score) AS avg_score,
    avg((avg_review_score <= 2)::INTEGER) AS low_score_share
FROM $conform_orders
LEFT JOIN $review_rollup USING (order_id)
WHERE days_late IS NOT NULL
GROUP BY ALL
