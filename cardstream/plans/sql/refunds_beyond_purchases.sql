-- Refunds whose running total exceeds the card's purchases at the same merchant until then.
, kept AS (SELECT unnest(min({'broker_ts': broker_ts, 'log_offset': log_offset, 'log_partition': log_partition}))
           FROM card_messages GROUP BY msg_key, msg_value),
used AS (SELECT DISTINCT ON (log_partition, log_offset) timed.*,
                lower(regexp_replace(merchant_name, '^\s+|\s+$', '', 'g')) AS canonical_name
         FROM timed SEMI JOIN kept USING (log_partition, log_offset)
         WHERE card_number <> '' AND merchant_name <> '' AND amount IS NOT NULL),
totals AS (SELECT *, coalesce(round(sum(CAST(amount AS DECIMAL(28,8))) FILTER (amount > 0) OVER until, 2), 0) AS purchased,
                  round(-sum(CAST(amount AS DECIMAL(28,8))) FILTER (amount < 0) OVER until, 2) AS refunded
           FROM used
           WINDOW until AS (PARTITION BY card_number, canonical_name ORDER BY transaction_time RANGE UNBOUNDED PRECEDING))
SELECT log_partition, log_offset, card_number, canonical_name, transaction_time, -amount AS refund_amount,
       CAST(purchased AS DOUBLE) AS purchased, CAST(refunded AS DOUBLE) AS refunded
FROM totals WHERE amount < 0 AND refunded > purchased
