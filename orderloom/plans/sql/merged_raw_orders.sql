-- The exported orders as text, with each updated order's newest update in place of its rows.
WITH newest AS (
    SELECT * EXCLUDE (update_id, loading_date)
    FROM (SELECT DISTINCT * FROM order_updates SEMI JOIN $newest_order_updates USING (update_id))
)
SELECT * FROM raw_orders ANTI JOIN newest USING (order_id)
UNION ALL
SELECT * FROM newest
