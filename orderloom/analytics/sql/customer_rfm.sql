WITH buyers AS (
    SELECT
        customer_unique_id,
        (DATE '2023-01-01' - max(bought_at)::DATE)::INTEGER AS recency_days,
        count(*) AS frequency,
        round(sum(coalesce($finite(total_payment), 0)), 2) AS monetary
    FROM (
        SELECT customer_unique_id, order_id, max(order_purchase_timestamp) AS bought_at
        FROM $purchases
        GROUP BY ALL
    )
    LEFT JOIN $payment_rollup USING (order_id)
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
