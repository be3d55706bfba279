-- Each card error on its own, from comma-joined values; a piece counts once per row.
SELECT error_type,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM (
  SELECT DISTINCT t.log_partition, t.log_offset, t.rid, trim(p.piece) AS error_type, t.is_fraud, t.amount
  FROM (SELECT row_number() OVER () AS rid, * FROM txns) t,
       unnest(string_split(t.errors, ',')) AS p(piece)
  WHERE trim(p.piece) <> '' AND trim(p.piece) <> 'No'
) x
GROUP BY error_type
