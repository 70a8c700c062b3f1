WITH declared (table_name, column_name, target_type) AS (
    VALUES
        ('geolocation', 'geolocation_lat', 'double'),
        ('geolocation', 'geolocation_lng', 'double'),
        ('order_items', 'order_item_id', 'int'),
        ('order_items', 'shipping_limit_date', 'timestamp'),
        ('order_items', 'price', 'float'),
        ('order_items', 'freight_value', 'float'),
        ('order_payments', 'payment_sequential', 'int'),
        ('order_payments', 'payment_installments', 'int'),
        ('order_payments', 'payment_value', 'float'),
        ('order_reviews', 'review_score', 'int'),
        ('order_reviews', 'review_creation_date', 'timestamp'),
        ('order_reviews', 'review_answer_timestamp', 'timestamp'),
        ('orders', 'order_purchase_timestamp', 'timestamp'),
        ('orders', 'order_approved_at', 'timestamp'),
        ('orders', 'order_delivered_carrier_date', 'timestamp'),
        ('orders', 'order_delivered_customer_date', 'timestamp'),
        ('orders', 'order_estimated_delivery_date', 'timestamp'),
        ('products', 'product_name_lenght', 'int'),
        ('products', 'product_description_lenght', 'int'),
        ('products', 'product_photos_qty', 'int'),
        ('products', 'product_weight_g', 'float'),
        ('products', 'product_length_cm', 'float'),
        ('products', 'product_height_cm', 'float'),
        ('products', 'product_width_cm', 'float')
),
cells AS (
    FROM raw_geolocation UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM raw_order_items UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM raw_order_payments UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM raw_order_reviews UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM raw_orders UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    FROM raw_products UNPIVOT (text FOR column_name IN (COLUMNS(*)))
),
texts AS (
    SELECT table_name, column_name, target_type, text, count(text) AS uses, CASE target_type
        WHEN 'int' THEN $read_int(text) IS NULL
        WHEN 'timestamp' THEN $read_timestamp(text) IS NULL
        ELSE $read_double(text) IS NULL
    END AS fails
    FROM declared
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT
    table_name, column_name, target_type,
    sum(uses)::BIGINT AS filled_count,
    coalesce(sum(uses) FILTER (fails), 0)::BIGINT AS failed_count,
    first(text ORDER BY uses DESC, text) FILTER (fails) AS commonest_bad_value
FROM texts
GROUP BY ALL
