-- uses: payments, clean_customers, customer_rejects
SELECT
  customer_id,
  coalesce(reject_reason, 'NEVER_LOADED') AS cause,
  count(*) AS transaction_count,
  sum(cents) / 100 AS total_amount_aud
FROM payments
ANTI JOIN clean_customers USING (customer_id)
LEFT JOIN customer_rejects USING (customer_id)
GROUP BY ALL
