-- Decoded and enriched transactions over the card_messages view (DuckDB dialect).
-- Shared prefix of the reference queries: defines decoded, txns and timed.
WITH msgs AS (
  SELECT log_partition, log_offset, msg_key, broker_ts,
         CASE WHEN msg_value IS NOT NULL AND octet_length(msg_value) > 0
                   AND json_valid(decode(msg_value))
              THEN CASE WHEN json_type(decode(msg_value)::JSON) = 'OBJECT'
                        THEN decode(msg_value)::JSON END END AS j
  FROM card_messages
),
decoded AS (
  SELECT log_partition, log_offset,
         decode(msg_key) AS message_key,
         broker_ts AS kafka_timestamp,
         CASE WHEN json_type(j, '$.user_id') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.user_id') END AS user_id,
         CASE WHEN json_type(j, '$.card_number') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.card_number') END AS card_number,
         CASE WHEN json_type(j, '$.year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.year') AS INTEGER) END AS year,
         CASE WHEN json_type(j, '$.month') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.month') AS INTEGER) END AS month,
         CASE WHEN json_type(j, '$.day') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.day') AS INTEGER) END AS day,
         CASE WHEN json_type(j, '$.time') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.time') END AS time,
         CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN json_type(j, '$.use_chip') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.use_chip') END AS use_chip,
         CASE WHEN json_type(j, '$.merchant_name') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.merchant_name') END AS merchant_name,
         CASE WHEN json_type(j, '$.merchant_city') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.merchant_city') END AS merchant_city,
         CASE WHEN json_type(j, '$.merchant_state') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.merchant_state') END AS merchant_state,
         CASE WHEN json_type(j, '$.zip_code') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.zip_code') END AS zip_code,
         CASE WHEN json_type(j, '$.mcc') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.mcc') END AS mcc,
         CASE WHEN json_type(j, '$.errors') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.errors') END AS errors,
         CASE WHEN json_type(j, '$.is_fraud') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.is_fraud') END AS is_fraud,
         CASE WHEN json_type(j, '$.ingested_at') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.ingested_at') END AS ingested_at,
         CASE WHEN json_type(j, '$.source') NOT IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN json_extract_string(j, '$.source') END AS source
  FROM msgs
),
dated AS (
  SELECT *,
         CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
                   AND day <= dayofmonth(last_day(make_date(year, month, 1)))
              THEN make_date(year, month, day) END AS real_date
  FROM decoded
),
txns AS (
  SELECT log_partition, log_offset, message_key, kafka_timestamp, user_id, card_number, year, month, day,
         time, amount, use_chip, merchant_name, merchant_city, merchant_state, zip_code, mcc, errors, is_fraud,
         ingested_at, source,
         concat_ws(' ', concat_ws('-', year, month, day), time) AS transaction_datetime,
         TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour,
         CASE WHEN isodow(real_date) IN (6, 7) THEN 'Yes' ELSE 'No' END AS is_weekend,
         CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
              WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category,
         real_date
  FROM dated
),
timed AS (
  SELECT *,
         make_timestamp(year, month, day,
                        TRY_CAST(regexp_extract(time, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER),
                        TRY_CAST(regexp_extract(time, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER),
                        TRY_CAST(regexp_extract(time, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)
         ) AS transaction_time
  FROM txns
  WHERE real_date IS NOT NULL
    AND regexp_matches(time, '^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$')
)
