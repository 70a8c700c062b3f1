SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    order_status,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count
FROM $conform_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
