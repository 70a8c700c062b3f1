SELECT
    * REPLACE (
        $read_int(payment_sequential) AS payment_sequential,
        $read_int(payment_installments) AS payment_installments,
        $read_float(payment_value) AS payment_value
    ),
    '2023-01-01' AS loading_date
FROM raw_order_payments
WHERE order_id IS NOT NULL
