-- Distinct users and merchants per city and state.
SELECT merchant_city, merchant_state, count(DISTINCT user_id) AS unique_users, count(DISTINCT merchant_name) AS unique_merchants FROM txns GROUP BY merchant_city, merchant_state
