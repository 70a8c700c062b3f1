SELECT
    order_id,
    count(*) AS qty_products,
    count(DISTINCT product_id) AS qty_distinct_products,
    count(DISTINCT seller_id) AS qty_distinct_sellers,
    sum(price::DOUBLE) AS order_total,
    sum(freight_value::DOUBLE) AS order_freight_total,
    max(shipping_limit_date) AS shipping_limit_date
FROM $conform_order_items
GROUP BY ALL
