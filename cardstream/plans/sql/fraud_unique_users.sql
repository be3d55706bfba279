-- Distinct fraud users per fraud pattern group.
SELECT hour, merchant_city, amount_category, use_chip, count(DISTINCT user_id) AS unique_fraud_users FROM txns WHERE is_fraud = 'Yes' GROUP BY hour, merchant_city, amount_category, use_chip
