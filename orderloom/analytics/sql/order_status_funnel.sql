SELECT
    order_status,
    count(*) AS order_rows,
    count(*) FILTER (order_purchase_timestamp IS NOT NULL) AS purchased,
    count(*) FILTER (order_approved_at IS NOT NULL) AS approved,
    count(*) FILTER (order_delivered_carrier_date IS NOT NULL) AS shipped,
    count(*) FILTER (order_delivered_customer_date IS NOT NULL) AS delivered
FROM $conform_orders
GROUP BY ALL
