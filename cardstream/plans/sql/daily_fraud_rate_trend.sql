-- Daily fraud rate and the rate over the trailing seven dates present.
SELECT txn_date, transaction_count, fraud_count,
       round(fraud_count / transaction_count * 100, 2) AS fraud_rate,
       round(sum(fraud_count) OVER w / sum(transaction_count) OVER w * 100, 2) AS trailing_7d_rate
FROM (SELECT real_date AS txn_date, count(*) AS transaction_count,
             count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count
      FROM txns WHERE real_date IS NOT NULL GROUP BY real_date) d
WINDOW w AS (ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
