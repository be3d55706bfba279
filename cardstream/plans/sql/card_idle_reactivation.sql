-- Card transactions after 30 or more idle days.
SELECT log_partition, log_offset, card_number, transaction_time, gap_seconds AS idle_seconds
FROM (SELECT log_partition, log_offset, card_number, transaction_time,
             CAST(epoch(transaction_time) - epoch(lag(transaction_time) OVER (
                  PARTITION BY card_number ORDER BY transaction_time, log_partition, log_offset)) AS BIGINT) AS gap_seconds
      FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM timed WHERE card_number IS NOT NULL) cr) g
WHERE gap_seconds >= 30 * 86400
