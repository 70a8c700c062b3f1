SELECT
    * REPLACE (
        $read_int(order_item_id) AS order_item_id,
        $read_timestamp(shipping_limit_date) AS shipping_limit_date,
        $read_float(price) AS price,
        $read_float(freight_value) AS freight_value
    ),
    '2023-01-01' AS loading_date
FROM raw_order_items
