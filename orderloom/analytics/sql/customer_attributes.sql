SELECT
    customer_id,
    min(customer_unique_id) AS customer_unique_id,
    min(customer_state) AS customer_state,
    min(customer_zip_code_prefix) AS customer_zip_code_prefix
FROM $conform_customers
GROUP BY ALL
