-- Merchants seen under two or more category codes in the same city.
SELECT merchant_name, merchant_city,
       list_sort(list_distinct(list(mcc) FILTER (WHERE mcc IS NOT NULL))) AS mcc_values,
       count(*) AS transaction_count
FROM txns
GROUP BY merchant_name, merchant_city
HAVING count(DISTINCT mcc) >= 2
