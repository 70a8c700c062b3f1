SELECT
    order_id, customer_id, order_status,
    qty_products, qty_distinct_products, qty_distinct_sellers, ct_reviews, avg_review_score,
    ct_payment_types, payment_types, payment_installments,
    order_total, order_freight_total, total_payment,
    order_purchase_timestamp, order_approved_at, shipping_limit_date,
    order_estimated_delivery_date, order_delivered_carrier_date, order_delivered_customer_date
FROM $conform_orders
LEFT JOIN $order_item_rollup USING (order_id)
LEFT JOIN $review_rollup USING (order_id)
LEFT JOIN $payment_rollup USING (order_id)
