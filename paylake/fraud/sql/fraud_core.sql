-- uses: fraud_links
WITH RECURSIVE peeled AS (
  SELECT *, false AS settled FROM fraud_links
  UNION ALL
  SELECT customer_id, merchant_id, frauds, cents, bool_and(stays) OVER ()
  FROM (
    SELECT
      *,
      count(*) OVER (PARTITION BY customer_id) > 1
        AND count(*) OVER (PARTITION BY merchant_id) > 1 AS stays
    FROM peeled
    WHERE NOT settled
  )
  QUALIFY stays
)
SELECT customer_id, merchant_id, frauds AS fraud_count, cents / 100 AS fraud_amount_aud
FROM peeled
WHERE settled
