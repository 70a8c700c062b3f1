SELECT *, '2023-01-01' AS loading_date
FROM raw_customers
WHERE customer_id IS NOT NULL
