-- The order facts over the merged orders.
WITH merged AS $merged_raw_orders
SELECT * FROM (WITH raw_orders AS (SELECT * FROM merged) SELECT * FROM $fact_orders)
