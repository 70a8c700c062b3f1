WITH lives AS (
    SELECT
        min(order_purchase_timestamp)::DATE AS opens,
        max(order_delivered_customer_date)::DATE AS delivered,
        CASE WHEN delivered < opens THEN opens ELSE delivered END AS closes
    FROM $conform_orders
    GROUP BY order_id
    HAVING opens IS NOT NULL AND count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
)
SELECT
    calendar_date,
    count(*) FILTER (opens = calendar_date) AS opened,
    count(*) FILTER (closes = calendar_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > calendar_date) AS open_orders
FROM (SELECT DISTINCT unnest([opens, closes]) AS calendar_date FROM lives)
JOIN lives ON opens <= calendar_date
GROUP BY ALL
