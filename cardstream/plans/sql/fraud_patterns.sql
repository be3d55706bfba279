-- Fraud rows by hour, city, amount band and entry method.
SELECT hour, merchant_city, amount_category, use_chip,
       count(*) AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS fraud_amount,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_fraud_amount
FROM txns
WHERE is_fraud = 'Yes'
GROUP BY hour, merchant_city, amount_category, use_chip
