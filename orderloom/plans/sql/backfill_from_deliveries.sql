-- The order facts, with the pooled records in place of the exports.
WITH pooled AS (
    SELECT table_name, record FROM $accepted_files JOIN $single_line_records USING (file_id)
),
raw_orders AS (
    SELECT
        record['order_id'] AS order_id,
        record['customer_id'] AS customer_id,
        record['order_status'] AS order_status,
        record['order_purchase_timestamp'] AS order_purchase_timestamp,
        record['order_approved_at'] AS order_approved_at,
        record['order_delivered_carrier_date'] AS order_delivered_carrier_date,
        record['order_delivered_customer_date'] AS order_delivered_customer_date,
        record['order_estimated_delivery_date'] AS order_estimated_delivery_date
    FROM pooled
    WHERE table_name = 'shop_orders'
),
raw_order_items AS (
    SELECT
        record['order_id'] AS order_id,
        record['order_item_id'] AS order_item_id,
        record['product_id'] AS product_id,
        record['seller_id'] AS seller_id,
        record['shipping_limit_date'] AS shipping_limit_date,
        record['price'] AS price,
        record['freight_value'] AS freight_value
    FROM pooled
    WHERE table_name = 'shop_order_items'
),
raw_order_reviews AS (
    SELECT
        record['review_id'] AS review_id,
        record['order_id'] AS order_id,
        record['review_score'] AS review_score,
        record['review_comment_title'] AS review_comment_title,
        record['review_comment_message'] AS review_comment_message,
        record['review_creation_date'] AS review_creation_date,
        record['review_answer_timestamp'] AS review_answer_timestamp
    FROM pooled
    WHERE table_name = 'shop_order_reviews'
),
raw_order_payments AS (
    SELECT
        record['order_id'] AS order_id,
        record['payment_sequential'] AS payment_sequential,
        record['payment_type'] AS payment_type,
        record['payment_installments'] AS payment_installments,
        record['payment_value'] AS payment_value
    FROM pooled
    WHERE table_name = 'shop_order_payments'
)
SELECT * FROM $fact_orders
