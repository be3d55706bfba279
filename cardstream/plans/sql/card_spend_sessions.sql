-- Sessions per card separated by 30 or more idle minutes.
SELECT card_number, min(transaction_time) AS session_start, max(transaction_time) AS last_txn,
       count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count
FROM (SELECT *, sum(st) OVER (PARTITION BY card_number ORDER BY transaction_time, log_partition, log_offset
                              ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN lag(transaction_time) OVER w IS NULL
                             OR transaction_time - lag(transaction_time) OVER w >= INTERVAL 30 MINUTE
                           THEN 1 ELSE 0 END AS st
            FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM timed WHERE card_number IS NOT NULL) cr
            WINDOW w AS (PARTITION BY card_number ORDER BY transaction_time, log_partition, log_offset)) g) s
GROUP BY card_number, sid
