WITH revenues AS (
    SELECT product_id, round(sum(price::DOUBLE), 2) AS revenue
    FROM $conform_order_items
    WHERE $finite(price) > 0
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER by_revenue AS revenue_rank,
    sum(revenue) OVER by_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM revenues
WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
