SELECT sellers.* EXCLUDE (loading_date), lat AS geolocation_lat, lng AS geolocation_lng
FROM $conform_sellers AS sellers
LEFT JOIN $zip_positions ON seller_zip_code_prefix = zip_code_prefix
