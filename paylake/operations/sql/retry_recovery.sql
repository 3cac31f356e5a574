-- uses: payments
SELECT DISTINCT ON (failure.transaction_id)
  failure.transaction_id, failure.failure_category, failure.amount_aud,
  retry.transaction_id AS recovered_by,
  date_diff('microsecond', failure.transaction_date, retry.transaction_date) / 1e6 AS wait_seconds
FROM payments AS failure
LEFT JOIN (FROM payments WHERE approved) AS retry
  ON retry.customer_id = failure.customer_id
  AND retry.merchant_id = failure.merchant_id
  AND retry.currency = failure.currency
  AND retry.amount_usd = failure.amount_usd
  AND retry.transaction_date > failure.transaction_date
  AND retry.transaction_date <= failure.transaction_date + INTERVAL 30 MINUTES
WHERE failure.transaction_status IN ('DECLINED', 'TIMED_OUT', 'ERROR')
  AND failure.transaction_date IS NOT NULL
ORDER BY retry.transaction_date, retry.transaction_id
