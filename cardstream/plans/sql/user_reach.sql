-- Distinct cities and merchants per user.
SELECT user_id, count(DISTINCT merchant_city) AS cities_visited, count(DISTINCT merchant_name) AS merchants_used FROM txns GROUP BY user_id
