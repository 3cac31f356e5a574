-- uses: payments
SELECT
  is_fraud, failure_category,
  count(*) AS transaction_count,
  sum(cents) / 100 AS total_amount_aud,
  sum(cents) / 100 / count(*) AS avg_amount_aud
FROM payments
GROUP BY ALL
ORDER BY is_fraud DESC, transaction_count DESC, failure_category
