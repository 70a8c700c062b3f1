SELECT *, 'order/cust/seller id null' AS reason
FROM $typed_order_items
WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL
