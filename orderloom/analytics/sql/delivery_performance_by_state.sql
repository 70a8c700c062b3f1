WITH deliveries AS (
    SELECT
        customer_id,
        epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM $conform_orders
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT
    customer_state,
    count(*) AS delivered_count,
    avg(days) AS avg_days,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days,
    avg(is_late::INTEGER) AS late_share
FROM deliveries
LEFT JOIN $customer_attributes USING (customer_id)
GROUP BY ALL
