-- uses: standardized_logs
WITH attempts AS (
  SELECT DISTINCT transaction_id, transaction_date
  FROM bronze_transaction
  WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
),
closing AS (
  FROM standardized_logs WHERE event_type IN ('COMPLETION', 'ERROR', 'FRAUD_DETECTION')
)
SELECT attempts.*, count(event_time) > 0 AS confirmed, min(event_time) AS confirmed_at
FROM attempts
LEFT JOIN closing
  ON closing.transaction_id = attempts.transaction_id
  AND event_time BETWEEN transaction_date AND transaction_date + INTERVAL 5 SECONDS
GROUP BY ALL
