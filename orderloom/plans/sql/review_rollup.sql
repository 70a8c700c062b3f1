SELECT order_id, count(*) AS ct_reviews, avg(review_score) AS avg_review_score
FROM $conform_order_reviews
GROUP BY ALL
