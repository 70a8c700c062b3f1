SELECT
    * REPLACE (
        $read_timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
        $read_timestamp(order_approved_at) AS order_approved_at,
        $read_timestamp(order_delivered_carrier_date) AS order_delivered_carrier_date,
        $read_timestamp(order_delivered_customer_date) AS order_delivered_customer_date,
        $read_timestamp(order_estimated_delivery_date) AS order_estimated_delivery_date
    ),
    '2023-01-01' AS loading_date
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
