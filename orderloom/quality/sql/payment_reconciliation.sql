SELECT
    order_id,
    $finite(due) AS amount_due,
    $finite(total_payment) AS amount_paid,
    CASE
        WHEN qty_products IS NULL THEN 'no_items'
        WHEN ct_payment_types IS NULL THEN 'no_payments'
        WHEN amount_due IS NULL OR amount_paid IS NULL THEN 'unreadable'
        WHEN amount_paid - amount_due > 0.005 THEN 'overpaid'
        WHEN amount_due - amount_paid > 0.005 THEN 'underpaid'
    END AS finding
FROM (SELECT *, order_total + order_freight_total AS due FROM $order_item_rollup)
FULL JOIN $payment_rollup USING (order_id)
WHERE finding IS NOT NULL
