-- Cards per merchant and city, and those used there before their first fraud.
, cards AS (SELECT * FROM timed WHERE card_number <> '' AND transaction_time IS NOT NULL),
frauds AS (SELECT card_number, min(transaction_time) AS first_fraud FROM cards WHERE is_fraud = 'Yes' GROUP BY card_number)
SELECT merchant_name, merchant_city, count(DISTINCT card_number) AS cards,
       count(DISTINCT card_number) FILTER (transaction_time < first_fraud) AS exposed_cards,
       count(DISTINCT card_number) FILTER (transaction_time < first_fraud) / count(DISTINCT card_number) AS exposed_share
FROM cards LEFT JOIN frauds USING (card_number) WHERE merchant_name IS NOT NULL
GROUP BY merchant_name, merchant_city HAVING exposed_cards > 0
