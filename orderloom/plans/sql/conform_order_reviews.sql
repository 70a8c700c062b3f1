SELECT
    * REPLACE (
        $read_int(review_score) AS review_score,
        $read_timestamp(review_creation_date) AS review_creation_date,
        $read_timestamp(review_answer_timestamp) AS review_answer_timestamp
    ),
    '2023-01-01' AS loading_date
FROM raw_order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
