-- Merchant keys whose gold row is repeated, missing, unexpected or out of date.
, expected AS (
  SELECT merchant_name, merchant_city, mcc, count(*) AS n, round(CAST(sum(CAST(amount AS DECIMAL(28, 8))) AS DOUBLE), 2) AS amount,
         count(*) FILTER (is_fraud = 'Yes') AS f
  FROM txns GROUP BY ALL
),
gold AS (
  SELECT merchant_name, merchant_city, mcc, count(*) AS gold_rows, any_value(transaction_count) AS n,
         any_value(total_amount) AS amount, any_value(fraud_count) AS f
  FROM gold_merchant_prior GROUP BY ALL
),
both_sides AS (
  SELECT coalesce(g.merchant_name, e.merchant_name) AS merchant_name, coalesce(g.merchant_city, e.merchant_city) AS merchant_city,
         coalesce(g.mcc, e.mcc) AS mcc, coalesce(gold_rows, 0) AS gold_rows, g.n AS gn, g.amount AS ga, g.f AS gf,
         e.n AS en, e.amount AS ea, e.f AS ef,
         CASE WHEN gold_rows > 1 THEN 'duplicate' WHEN gold_rows IS NULL THEN 'missing' WHEN e.n IS NULL THEN 'unknown'
              WHEN g.n IS DISTINCT FROM e.n OR g.f IS DISTINCT FROM e.f
                   OR round(g.amount * 100) IS DISTINCT FROM round(e.amount * 100) THEN 'stale' END AS issue
  FROM gold g FULL JOIN expected e ON g.merchant_name IS NOT DISTINCT FROM e.merchant_name
       AND g.merchant_city IS NOT DISTINCT FROM e.merchant_city AND g.mcc IS NOT DISTINCT FROM e.mcc
)
SELECT merchant_name, merchant_city, mcc, issue, gold_rows, CASE WHEN gold_rows = 1 THEN gn END AS gold_count,
       CASE WHEN gold_rows = 1 THEN ga END AS gold_amount, en AS expected_count, ea AS expected_amount
FROM both_sides WHERE issue IS NOT NULL
