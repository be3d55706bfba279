-- Canonical merchant names with two or more exact spellings.
SELECT lower(regexp_replace(merchant_name, '^\s+|\s+$', '', 'g')) AS canonical_name,
       count(DISTINCT merchant_name) AS spellings,
       count(*) AS transaction_count
FROM txns
WHERE merchant_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT merchant_name) >= 2
