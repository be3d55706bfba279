-- Rows, keys and the dominant key of each topic partition.
SELECT p.log_partition, p.messages, p.null_key_messages, p.distinct_keys,
       t.k AS top_key, coalesce(t.n, 0) AS top_key_messages,
       p.messages / sum(p.messages) OVER () AS share_of_topic
FROM (SELECT log_partition, count(*) AS messages, count(*) FILTER (WHERE msg_key IS NULL) AS null_key_messages,
             count(DISTINCT msg_key) AS distinct_keys
      FROM card_messages GROUP BY log_partition) p
LEFT JOIN (SELECT log_partition, k, n FROM (
             SELECT log_partition, k, n, row_number() OVER (PARTITION BY log_partition ORDER BY n DESC, k ASC) AS r
             FROM (SELECT log_partition, decode(msg_key) AS k, count(*) AS n FROM card_messages
                   WHERE msg_key IS NOT NULL GROUP BY 1, 2) c) x WHERE r = 1) t
  ON t.log_partition = p.log_partition
