-- Each reviewed transaction's final decision.
SELECT DISTINCT ON (transaction_id) transaction_id, disposition, disposition_date
FROM case_reviews
ORDER BY disposition_date DESC, review_id DESC
