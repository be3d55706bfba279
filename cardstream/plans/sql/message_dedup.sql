-- One row per group of byte-equal key and value: the earliest copy and the group size.
SELECT arg_min(log_partition, (broker_ts, log_offset, log_partition)) AS log_partition,
       arg_min(log_offset, (broker_ts, log_offset, log_partition)) AS log_offset,
       decode(msg_key) AS message_key,
       min(broker_ts) AS broker_ts,
       count(*) AS copies
FROM card_messages
GROUP BY msg_key, msg_value
