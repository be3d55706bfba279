-- The three users with the highest spend in each merchant state.
SELECT merchant_state, CAST(rank AS INTEGER) AS rank, user_id, total_spent
FROM (SELECT merchant_state, user_id, total_spent,
             row_number() OVER (PARTITION BY merchant_state ORDER BY total_spent DESC, user_id ASC) AS rank
      FROM (SELECT merchant_state, user_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
            FROM txns
            WHERE merchant_state IS NOT NULL AND merchant_state <> '' AND user_id IS NOT NULL
              AND user_id <> '' AND amount IS NOT NULL
            GROUP BY merchant_state, user_id) s) r
WHERE rank <= 3
