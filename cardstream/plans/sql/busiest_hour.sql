-- The hour of day with most rows; ties to the smaller hour.
SELECT hour, count(*) AS transaction_count
FROM txns WHERE hour IS NOT NULL
GROUP BY hour
ORDER BY transaction_count DESC, hour ASC
LIMIT 1
