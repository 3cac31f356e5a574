-- uses: payments
SELECT
  transaction_id, customer_id, transaction_date,
  count(*) OVER span AS attempts,
  count(*) FILTER (NOT approved) OVER span AS failed_attempts,
  sum(cents) OVER span / 100 AS attempted_aud
FROM payments
WHERE transaction_date IS NOT NULL
WINDOW span AS (
  PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 10 MINUTES PRECEDING
)
QUALIFY attempts >= 5
