WITH per_extract AS (
    SELECT order_id, loading_date, order_status
    FROM order_updates
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, loading_date ORDER BY update_id DESC) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY loading_date)
        - row_number() OVER (PARTITION BY order_id, order_status ORDER BY loading_date) AS island
    FROM per_extract
),
runs AS (
    SELECT order_id, order_status, min(loading_date) AS valid_from
    FROM islands
    GROUP BY order_id, order_status, island
)
SELECT
    order_id,
    (row_number() OVER in_time)::INTEGER AS version,
    order_status,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
