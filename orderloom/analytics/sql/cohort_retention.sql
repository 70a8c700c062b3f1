WITH activity AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM (
        SELECT DISTINCT customer_unique_id, $month_of(order_purchase_timestamp) AS month
        FROM $purchases
    )
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS size FROM activity GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(*) AS active_buyers,
    size AS cohort_size,
    count(*) / size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, size
