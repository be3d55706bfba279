-- First and last transaction time, active days and rows per user.
SELECT user_id, min(transaction_time) AS first_txn, max(transaction_time) AS last_txn,
       count(DISTINCT CAST(transaction_time AS DATE)) AS active_days, count(*) AS transaction_count
FROM timed
WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id
