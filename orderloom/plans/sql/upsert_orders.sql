SELECT * FROM $conform_orders ANTI JOIN $newest_order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id) FROM $newest_order_updates
