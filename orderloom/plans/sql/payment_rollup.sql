SELECT
    order_id,
    count(DISTINCT payment_type) AS ct_payment_types,
    coalesce(list_sort(list(payment_type) FILTER (payment_type IS NOT NULL)), []) AS payment_types,
    sum(payment_installments)::BIGINT AS payment_installments,
    sum(payment_value::DOUBLE) AS total_payment
FROM $conform_order_payments
GROUP BY ALL
