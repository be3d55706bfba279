-- Standard measures per amount band.
SELECT amount_category,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_amount,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count,
       round(count(*) FILTER (WHERE is_fraud = 'Yes') / count(*) * 100, 2) AS fraud_rate
FROM txns
GROUP BY amount_category
