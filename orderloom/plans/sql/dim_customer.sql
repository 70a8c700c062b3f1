SELECT customers.* EXCLUDE (loading_date), geolocation_lat, geolocation_lng
FROM $conform_customers AS customers
LEFT JOIN $conform_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
