-- The ten city and state pairs with the highest total spend.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, merchant_city ASC NULLS LAST,
                               merchant_state ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_city, merchant_state, total_amount, transaction_count
FROM (SELECT merchant_city, merchant_state, count(*) AS transaction_count,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
      FROM txns GROUP BY merchant_city, merchant_state) c
ORDER BY rank
LIMIT 10
