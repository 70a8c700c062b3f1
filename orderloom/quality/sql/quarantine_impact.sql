WITH lost AS (
    SELECT
        order_id,
        count(*) AS lost_units,
        coalesce(sum($finite(price)), 0) AS lost_revenue
    FROM $quarantine_order_items
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT order_id, count(*) AS units, sum($finite(price)) AS revenue
    FROM $conform_order_items
    GROUP BY ALL
)
SELECT
    order_id,
    coalesce(units, 0) AS kept_units,
    coalesce(revenue, 0) AS kept_revenue,
    lost_units,
    lost_revenue
FROM lost
LEFT JOIN kept USING (order_id)
