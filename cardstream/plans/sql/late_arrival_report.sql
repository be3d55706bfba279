-- Messages that reached the topic more than an hour after the transaction.
SELECT log_partition, log_offset, message_key, transaction_time, kafka_timestamp AS broker_ts,
       CAST(trunc((epoch_us(kafka_timestamp) - epoch_us(transaction_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM timed
WHERE (epoch_us(kafka_timestamp) - epoch_us(transaction_time)) / 1000000 > 3600
