-- Distinct customers per merchant, city and category code.
SELECT merchant_name, merchant_city, mcc, count(DISTINCT user_id) AS unique_users FROM txns GROUP BY merchant_name, merchant_city, mcc
