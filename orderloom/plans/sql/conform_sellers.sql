SELECT *, '2023-01-01' AS loading_date
FROM raw_sellers
WHERE seller_id IS NOT NULL
