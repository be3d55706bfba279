-- Per card, rows and spend in one-hour windows starting every ten minutes.
SELECT card_number, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM (SELECT cr.*, time_bucket(INTERVAL 10 MINUTE, transaction_time) - k.k * INTERVAL 10 MINUTE AS window_start
      FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM timed WHERE card_number IS NOT NULL) cr, (SELECT unnest(generate_series(0, 5)) AS k) k) x
GROUP BY card_number, window_start
