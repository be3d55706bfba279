-- Spend, fraud and error profile per user.
SELECT user_id,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_transaction,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count,
       count(*) FILTER (WHERE errors <> 'No') AS error_count,
       round(count(*) FILTER (WHERE is_fraud = 'Yes') / count(*) * 100, 2) AS fraud_rate,
       round(count(*) FILTER (WHERE errors <> 'No') / count(*) * 100, 2) AS error_rate
FROM txns
GROUP BY user_id
