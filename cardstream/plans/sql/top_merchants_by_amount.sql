-- The ten merchants with the highest total spend.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, merchant_name ASC NULLS LAST,
                               merchant_city ASC NULLS LAST, mcc ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_name, merchant_city, mcc, total_amount, transaction_count
FROM (SELECT merchant_name, merchant_city, mcc, count(*) AS transaction_count,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
      FROM txns GROUP BY merchant_name, merchant_city, mcc) m
ORDER BY rank
LIMIT 10
