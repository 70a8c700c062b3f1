-- Rows are compared as JSON. The updates leave items, reviews and payments alone, and so the sums.
WITH order_facts AS (
    SELECT * EXCLUDE (order_total, order_freight_total, total_payment, avg_review_score)
    FROM (
        SELECT false AS is_later, * FROM $fact_orders
        UNION ALL
        SELECT true, * FROM $fact_orders_incremental
    )
),
item_facts AS (
    SELECT false AS is_later, * FROM $fact_order_items
    UNION ALL
    SELECT true, * FROM $updated_item_facts
),
published AS (
    SELECT table_name, is_later, order_id, json_merge_patch(fact, '{"is_later": 0}') AS fact
    FROM (
        SELECT 'fact_orders' AS table_name, is_later, order_id, to_json(order_facts) AS fact
        FROM order_facts
        UNION ALL
        SELECT 'fact_order_items', is_later, order_id, to_json(item_facts) FROM item_facts
    )
),
changed AS (
    SELECT
        table_name,
        order_id,
        count(*) FILTER (NOT is_later) AS rows_before,
        count(*) FILTER (is_later) AS rows_after
    FROM published
    GROUP BY ALL
    HAVING list_sort(list(fact::VARCHAR) FILTER (is_later))
        IS DISTINCT FROM list_sort(list(fact::VARCHAR) FILTER (NOT is_later))
),
one_sided AS (
    SELECT DISTINCT table_name, order_id, name
    FROM (SELECT *, unnest(json_keys(fact)) AS name FROM published)
    GROUP BY table_name, order_id, name, json_extract_string(fact, name)
    HAVING count(DISTINCT is_later) = 1
)
SELECT
    changed.*,
    coalesce(
        list(name ORDER BY name) FILTER (name IS NOT NULL AND least(rows_before, rows_after) > 0),
        []
    ) AS changed_columns
FROM changed
LEFT JOIN one_sided USING (table_name, order_id)
GROUP BY ALL
