SELECT sellers.* EXCLUDE (loading_date), geolocation_lat, geolocation_lng
FROM $conform_sellers AS sellers
LEFT JOIN $conform_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
