-- Purchases of users with another purchase at least 500 km away in the hour before, and the farthest such place.
, places AS (
  SELECT city, state, radians(arg_min(latitude, place_id)) AS lat, radians(arg_min(longitude, place_id)) AS lon
  FROM city_locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY city, state
),
visits AS (
  SELECT DISTINCT log_partition, log_offset, user_id, transaction_time, merchant_city, merchant_state, lat, lon
  FROM timed JOIN places ON merchant_city = city AND merchant_state = state
  WHERE user_id <> '' AND transaction_time IS NOT NULL
),
pairs AS (
  SELECT v.*, o.merchant_city AS far_city, o.merchant_state AS far_state,
         2 * 6371 * asin(sqrt(pow(sin((v.lat - o.lat) / 2), 2) + cos(v.lat) * cos(o.lat) * pow(sin((v.lon - o.lon) / 2), 2)))
         AS distance_km
  FROM visits v JOIN visits o ON v.user_id = o.user_id
       AND o.transaction_time BETWEEN v.transaction_time - INTERVAL 60 MINUTE AND v.transaction_time
)
SELECT log_partition, log_offset, user_id, transaction_time, merchant_city, merchant_state, far_city, far_state, distance_km
FROM pairs WHERE distance_km >= 500
QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY distance_km DESC, far_city, far_state) = 1
