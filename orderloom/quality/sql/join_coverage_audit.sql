WITH links (child_table, parent_table) AS (
    VALUES
        ('order_items', 'orders'),
        ('order_payments', 'orders'),
        ('order_reviews', 'orders'),
        ('order_items', 'products'),
        ('order_items', 'sellers'),
        ('orders', 'customers'),
        ('customers', 'geolocation'),
        ('sellers', 'geolocation'),
        ('products', 'product_category_name_translation')
),
children AS (
    SELECT child_table, parent_table, key, coalesce(matches, 0) AS matches
    FROM $child_keys
    LEFT JOIN $parent_keys USING (parent_table, key)
)
SELECT
    child_table,
    parent_table,
    count(matches) AS child_rows,
    count(matches) FILTER (key IS NULL) AS null_rows,
    count(key) FILTER (matches = 0) AS orphan_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    coalesce(max(matches), 0) AS max_matches,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows
FROM links
LEFT JOIN children USING (child_table, parent_table)
GROUP BY ALL
