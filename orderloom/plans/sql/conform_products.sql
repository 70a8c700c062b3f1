SELECT
    * REPLACE (
        $read_int(product_name_lenght) AS product_name_lenght,
        $read_int(product_description_lenght) AS product_description_lenght,
        $read_int(product_photos_qty) AS product_photos_qty,
        $read_float(product_weight_g) AS product_weight_g,
        $read_float(product_length_cm) AS product_length_cm,
        $read_float(product_height_cm) AS product_height_cm,
        $read_float(product_width_cm) AS product_width_cm
    ),
    '2023-01-01' AS loading_date
FROM raw_products
WHERE product_id IS NOT NULL
