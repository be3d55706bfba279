-- Per field and issue, the JSON-object messages whose field is missing, null, mistyped or unknown.
SELECT field, issue, count(*) AS messages
FROM (
  SELECT f.field,
         CASE WHEN json_type(m.j, '$.' || f.field) IS NULL THEN 'missing'
              WHEN json_type(m.j, '$.' || f.field) = 'NULL' THEN 'null'
              WHEN f.kind = 'int' AND json_type(m.j, '$.' || f.field) NOT IN ('UBIGINT', 'BIGINT') THEN 'wrong_type'
              WHEN f.kind = 'num' AND json_type(m.j, '$.' || f.field) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'wrong_type'
              WHEN f.kind = 'str' AND json_type(m.j, '$.' || f.field) <> 'VARCHAR' THEN 'wrong_type'
         END AS issue
  FROM msgs m,
       (VALUES ('user_id', 'str'), ('card_number', 'str'), ('year', 'int'), ('month', 'int'), ('day', 'int'),
               ('time', 'str'), ('amount', 'num'), ('use_chip', 'str'), ('merchant_name', 'str'),
               ('merchant_city', 'str'), ('merchant_state', 'str'), ('zip_code', 'str'), ('mcc', 'str'),
               ('errors', 'str'), ('is_fraud', 'str'), ('ingested_at', 'str'), ('source', 'str')) f(field, kind)
  WHERE m.j IS NOT NULL
  UNION ALL
  SELECT k.key AS field, 'unknown' AS issue
  FROM msgs m, unnest(json_keys(m.j)) AS k(key)
  WHERE m.j IS NOT NULL
    AND k.key NOT IN ('user_id', 'card_number', 'year', 'month', 'day', 'time', 'amount', 'use_chip',
                      'merchant_name', 'merchant_city', 'merchant_state', 'zip_code', 'mcc', 'errors',
                      'is_fraud', 'ingested_at', 'source')
) x
WHERE issue IS NOT NULL
GROUP BY field, issue
