-- Refund activity per merchant, city and category code.
SELECT merchant_name, merchant_city, mcc,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE amount < 0) AS refund_count,
       -CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE amount < 0) AS DOUBLE) AS refunded_amount,
       round(count(*) FILTER (WHERE amount < 0) / count(*) * 100, 2) AS refund_rate
FROM txns
GROUP BY merchant_name, merchant_city, mcc
