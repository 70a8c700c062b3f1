SELECT
    file_id,
    nullif(fields[list_position(header, 'review_id')], '') AS review_id,
    nullif(fields[list_position(header, 'order_id')], '') AS order_id,
    nullif(fields[list_position(header, 'review_score')], '') AS review_score,
    nullif(fields[list_position(header, 'review_comment_title')], '') AS review_comment_title,
    nullif(fields[list_position(header, 'review_comment_message')], '') AS review_comment_message,
    nullif(fields[list_position(header, 'review_creation_date')], '') AS review_creation_date,
    nullif(fields[list_position(header, 'review_answer_timestamp')], '') AS review_answer_timestamp
FROM (
    SELECT file_id, records[1] AS header, unnest(records[2:]) AS fields
    FROM $multi_line_records
    WHERE file_name = 'shop_order_reviews_dataset.csv'
)
