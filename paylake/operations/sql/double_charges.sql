-- uses: payments
SELECT
  transaction_id,
  lag(transaction_id) OVER purchase AS previous_transaction_id,
  customer_id, merchant_id, amount_aud,
  date_diff('microsecond', lag(transaction_date) OVER purchase, transaction_date) / 1e6
    AS gap_seconds
FROM payments
WHERE approved AND transaction_date IS NOT NULL
WINDOW purchase AS (
  PARTITION BY customer_id, merchant_id, currency, amount_usd
  ORDER BY transaction_date, transaction_id
)
QUALIFY gap_seconds <= 60
