SELECT
    order_id,
    item_rows,
    fact_item_rows,
    coalesce(order_rows, 0) AS fact_order_rows,
    coalesce(units, 0)::BIGINT AS fact_order_units
FROM (SELECT order_id, count(*) AS item_rows FROM $conform_order_items GROUP BY ALL)
JOIN (
    SELECT order_id, count(*) AS fact_item_rows FROM $fact_order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS order_rows, sum(qty_products) AS units
    FROM $fact_orders
    GROUP BY ALL
) USING (order_id)
WHERE NOT (item_rows = fact_item_rows AND item_rows = fact_order_units)
