WITH daily AS (
    SELECT
        seller_id,
        order_purchase_timestamp::DATE AS purchase_date,
        count(*) AS units,
        sum(coalesce($finite(price), 0)) AS revenue
    FROM $fact_order_items
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(units) OVER period)::BIGINT AS units_28d, sum(revenue) OVER period AS revenue_28d
FROM daily
WINDOW period AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 27 DAYS PRECEDING)
