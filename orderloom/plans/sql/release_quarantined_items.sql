WITH sellers AS (
    SELECT product_id, price, min(seller_id) AS only_seller
    FROM $conform_order_items
    GROUP BY ALL
    HAVING count(DISTINCT seller_id) = 1
),
products AS (
    SELECT seller_id, price, min(product_id) AS only_product
    FROM $conform_order_items
    GROUP BY ALL
    HAVING count(DISTINCT product_id) = 1
),
examined AS (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL OR NOT isfinite(price) THEN NULL
            WHEN seller_id IS NULL AND only_seller IS NOT NULL THEN 'seller_id'
            WHEN product_id IS NULL AND only_product IS NOT NULL THEN 'product_id'
        END AS restored_column
    FROM $quarantine_order_items
    LEFT JOIN sellers USING (product_id, price)
    LEFT JOIN products USING (seller_id, price)
)
SELECT * EXCLUDE (only_seller, only_product) REPLACE (
    if(restored_column = 'product_id', only_product, product_id) AS product_id,
    if(restored_column = 'seller_id', only_seller, seller_id) AS seller_id,
    if(restored_column IS NULL, reason, NULL) AS reason
)
FROM examined
UNION ALL BY NAME
SELECT * FROM $conform_order_items
