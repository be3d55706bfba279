-- Distinct users on weekends and weekdays.
SELECT is_weekend, count(DISTINCT user_id) AS unique_users FROM txns GROUP BY is_weekend
