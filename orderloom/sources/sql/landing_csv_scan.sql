SELECT
    file_id,
    record['order_id'] AS order_id,
    record['order_item_id'] AS order_item_id,
    record['product_id'] AS product_id,
    record['seller_id'] AS seller_id,
    record['shipping_limit_date'] AS shipping_limit_date,
    record['price'] AS price,
    record['freight_value'] AS freight_value
FROM $single_line_records
WHERE file_name = 'shop_order_items_dataset.csv'
