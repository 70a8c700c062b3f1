WITH stages (order_status, stage) AS (
    VALUES
        ('created', 1), ('approved', 2), ('processing', 3), ('invoiced', 4), ('shipped', 5),
        ('delivered', 6)
),
periods AS (SELECT * FROM $order_status_history LEFT JOIN stages USING (order_status))
SELECT
    earlier.order_status AS from_status,
    later.order_status AS to_status,
    count(*) AS change_count,
    avg(TRY_CAST(later.valid_from AS DATE) - TRY_CAST(earlier.valid_from AS DATE)) AS avg_days,
    coalesce(later.stage < earlier.stage, false) AS is_backward
FROM periods AS earlier
JOIN periods AS later ON later.order_id = earlier.order_id AND later.version = earlier.version + 1
GROUP BY ALL
