-- uses: payments, clean_logs
WITH logged AS (
  SELECT payments.*, coalesce(event_type, 'MISSING') AS event_type
  FROM payments LEFT JOIN clean_logs USING (transaction_id)
)
SELECT
  transaction_status, event_type,
  event_type = if(approved, 'COMPLETION', if(is_fraud, 'FRAUD_DETECTION', 'ERROR')) AS agrees,
  count(*) AS transaction_count,
  sum(cents) / 100 AS total_amount_aud
FROM logged
GROUP BY ALL
