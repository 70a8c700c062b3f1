SELECT customers.* EXCLUDE (loading_date), lat AS geolocation_lat, lng AS geolocation_lng
FROM $conform_customers AS customers
LEFT JOIN $zip_positions ON customer_zip_code_prefix = zip_code_prefix
