SELECT *, NULL AS reason FROM $conform_order_items
UNION ALL
SELECT * FROM $quarantine_order_items
