WITH first_purchases AS (
    SELECT order_id, min(order_purchase_timestamp) AS bought_at FROM $conform_orders GROUP BY ALL
),
mix AS (
    SELECT
        $month_of(bought_at) AS purchase_month,
        payment_type,
        count(*) AS payment_count,
        count(DISTINCT order_id) AS order_count,
        sum($finite(payment_value)) AS total_value,
        avg(payment_installments) AS avg_installments
    FROM $conform_order_payments
    LEFT JOIN first_purchases USING (order_id)
    GROUP BY ALL
)
SELECT
    *,
    total_value / nullif(sum(total_value) OVER (PARTITION BY purchase_month), 0) AS value_share
FROM mix
