SELECT
    * EXCLUDE (update_id) REPLACE (
        $read_timestamp(order_purchase_timestamp) AS order_purchase_timestamp,
        $read_timestamp(order_approved_at) AS order_approved_at,
        $read_timestamp(order_delivered_carrier_date) AS order_delivered_carrier_date,
        $read_timestamp(order_delivered_customer_date) AS order_delivered_customer_date,
        $read_timestamp(order_estimated_delivery_date) AS order_estimated_delivery_date
    ),
    update_id
FROM order_updates
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loading_date DESC, update_id DESC) = 1
