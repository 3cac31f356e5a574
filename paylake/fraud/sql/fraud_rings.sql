-- uses: fraud_links
WITH RECURSIVE spread AS (
  SELECT *, customer_id AS ring_id, true AS changed FROM fraud_links
  UNION ALL
  SELECT customer_id, merchant_id, frauds, cents, smallest, smallest < ring_id
  FROM (
    SELECT
      *,
      least(
        min(ring_id) OVER (PARTITION BY customer_id), min(ring_id) OVER (PARTITION BY merchant_id)
      ) AS smallest
    FROM spread
    QUALIFY bool_or(changed) OVER ()
  )
),
settled AS (
  SELECT customer_id, merchant_id, frauds, cents, min(ring_id) AS ring_id FROM spread GROUP BY ALL
)
SELECT DISTINCT
  customer_id, ring_id,
  count(DISTINCT customer_id) OVER ring AS ring_customers,
  count(DISTINCT merchant_id) OVER ring AS ring_merchants,
  (sum(frauds) OVER ring)::BIGINT AS ring_frauds,
  sum(cents) OVER ring / 100 AS ring_fraud_aud
FROM settled
WINDOW ring AS (PARTITION BY ring_id)
