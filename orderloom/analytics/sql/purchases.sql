SELECT order_id, customer_unique_id, order_purchase_timestamp
FROM $conform_orders
JOIN $customer_attributes USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
