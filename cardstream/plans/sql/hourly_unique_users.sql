-- Distinct users per hour of day.
SELECT hour, count(DISTINCT user_id) AS unique_users FROM txns GROUP BY hour
