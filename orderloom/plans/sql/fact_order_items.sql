SELECT
    order_id, order_item_id, order_status, customer_id, seller_id, product_id, product_weight_g,
    product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
    price, freight_value,
    order_purchase_timestamp, order_approved_at, shipping_limit_date,
    order_estimated_delivery_date, order_delivered_carrier_date, order_delivered_customer_date
FROM $conform_order_items
LEFT JOIN $conform_orders USING (order_id)
LEFT JOIN $conform_products USING (product_id)
