-- Each product takes over any smaller label of a linked product, until no label changes.
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM $products_bought_together
),
labels (product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM $conform_order_items
    UNION ALL
    SELECT there, min(changed.family_id)
    FROM labels AS changed
    JOIN links ON here = changed.product_id
    JOIN recurring.labels AS known ON there = known.product_id
    WHERE changed.family_id < known.family_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM labels
