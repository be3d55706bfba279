-- Rows at which the card was used five or more times within ten minutes.
SELECT log_partition, log_offset, card_number, transaction_time, recent_count
FROM (SELECT *, count(*) OVER (PARTITION BY card_number ORDER BY transaction_time
                               RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS recent_count
      FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM timed WHERE card_number IS NOT NULL) cr) x
WHERE recent_count >= 5
