WITH timelines AS (
    SELECT
        order_id,
        ['purchased', 'approved', 'shipped', 'delivered'] AS steps,
        [
            order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date
        ] AS times,
        unnest([1, 1, 1, 2, 2, 3]) AS earlier,
        unnest([2, 3, 4, 3, 4, 4]) AS later
    FROM $conform_orders
)
SELECT
    order_id,
    steps[earlier] AS earlier_step,
    steps[later] AS later_step,
    count(*) AS row_count,
    max(epoch_us(times[earlier]) - epoch_us(times[later])) / 1e6 AS max_gap_seconds
FROM timelines
WHERE times[later] < times[earlier]
GROUP BY ALL
