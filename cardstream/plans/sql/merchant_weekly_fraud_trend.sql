-- Weekly fraud rate per merchant and city, with the rate over its trailing four weeks.
SELECT merchant_name, merchant_city, week_start, transaction_count, fraud_count,
       round(fraud_count / transaction_count * 100, 2) AS fraud_rate,
       round(sum(fraud_count) OVER w / sum(transaction_count) OVER w * 100, 2) AS trailing_4w_rate
FROM (SELECT merchant_name, merchant_city, CAST(date_trunc('week', real_date) AS DATE) AS week_start,
             count(*) AS transaction_count, count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count
      FROM txns WHERE real_date IS NOT NULL
      GROUP BY merchant_name, merchant_city, CAST(date_trunc('week', real_date) AS DATE)) x
WINDOW w AS (PARTITION BY merchant_name, merchant_city ORDER BY week_start
             RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
