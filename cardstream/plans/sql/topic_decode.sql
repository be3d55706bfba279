-- Every message as envelope plus the 17 typed fields.
SELECT log_partition, log_offset, message_key, kafka_timestamp, user_id, card_number, year, month, day, time,
       amount, use_chip, merchant_name, merchant_city, merchant_state, zip_code, mcc, errors, is_fraud,
       ingested_at, source
FROM decoded
