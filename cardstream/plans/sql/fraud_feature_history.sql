-- History of each card and merchant over the messages that arrived strictly earlier.
, kept AS (SELECT unnest(min({'broker_ts': broker_ts, 'log_offset': log_offset, 'log_partition': log_partition}))
           FROM card_messages GROUP BY msg_key, msg_value),
cards AS (SELECT DISTINCT ON (log_partition, log_offset) txns.* FROM txns SEMI JOIN kept USING (log_partition, log_offset)
          WHERE card_number <> '')
SELECT log_partition, log_offset, count(*) OVER card AS card_txns,
       CAST(round(sum(CAST(amount AS DECIMAL(28,8))) OVER card, 2) AS DOUBLE) / nullif(count(amount) OVER card, 0) AS card_avg_amount,
       count(*) FILTER (is_fraud = 'Yes') OVER card AS card_frauds,
       count(*) OVER visits = 0 AS new_merchant,
       count(*) OVER merchant AS merchant_txns,
       count(*) FILTER (is_fraud = 'Yes') OVER merchant AS merchant_frauds,
       CASE WHEN is_fraud = 'Yes' THEN 1 ELSE 0 END AS label
FROM cards
WINDOW card AS (PARTITION BY card_number ORDER BY kafka_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       visits AS (PARTITION BY card_number, merchant_name ORDER BY kafka_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       merchant AS (PARTITION BY merchant_name, merchant_city ORDER BY kafka_timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
