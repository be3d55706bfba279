-- Counts by weekend flag and hour with subtotals and a grand total.
SELECT CAST(2 - (grouping(is_weekend) + grouping(hour)) AS INTEGER) AS level, is_weekend, hour,
       count(*) AS transaction_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count
FROM txns
GROUP BY ROLLUP (is_weekend, hour)
