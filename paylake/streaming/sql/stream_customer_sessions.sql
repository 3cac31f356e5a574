WITH attempts AS (
  SELECT
    customer_id, transaction_id, transaction_date,
    lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)
      + INTERVAL 30 MINUTES < transaction_date AS follows_pause
  FROM bronze_transaction
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
numbered AS (
  SELECT
    *,
    count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY transaction_date)
      AS pauses
  FROM attempts
)
SELECT
  customer_id,
  min(transaction_date) AS session_start,
  max(transaction_date) AS session_end,
  count(DISTINCT transaction_id) AS attempts
FROM numbered
GROUP BY customer_id, pauses
