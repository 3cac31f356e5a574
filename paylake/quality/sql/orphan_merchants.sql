-- uses: payments, clean_merchants, merchant_rejects
SELECT
  merchant_id,
  coalesce(reject_reason, 'NEVER_LOADED') AS cause,
  count(*) AS transaction_count,
  sum(cents) / 100 AS total_amount_aud
FROM payments
ANTI JOIN clean_merchants USING (merchant_id)
LEFT JOIN merchant_rejects USING (merchant_id)
GROUP BY ALL
