-- Per card: distinct users, spend, fraud and first and last use.
SELECT card_number,
       count(DISTINCT CASE WHEN user_id <> '' THEN user_id END) AS user_count,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count,
       min(kafka_timestamp) AS first_seen,
       max(kafka_timestamp) AS last_seen
FROM txns
WHERE card_number IS NOT NULL
GROUP BY card_number
