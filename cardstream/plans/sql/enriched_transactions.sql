-- Bronze rows without the wall-clock processing_time.
SELECT log_partition, log_offset, message_key, kafka_timestamp, user_id, card_number, year, month, day, time,
       amount, use_chip, merchant_name, merchant_city, merchant_state, zip_code, mcc, errors, is_fraud,
       ingested_at, source, transaction_datetime, hour, is_weekend, amount_category
FROM txns
