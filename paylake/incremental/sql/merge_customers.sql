-- uses: judged_customers, valid_customer_versions, clean_customers
WITH earlier AS (
  SELECT * EXCLUDE (version_rank)
  FROM valid_customer_versions
  SEMI JOIN (
    SELECT customer_id, min(version_rank) AS version_rank
    FROM judged_customers
    WHERE load_timestamp < TIMESTAMP '2025-06-01'
    GROUP BY customer_id
  ) USING (customer_id, version_rank)
)
SELECT
  customer_id,
  CASE
    WHEN earlier.customer_id IS NULL THEN 'INSERT'
    WHEN later.customer_id IS NULL THEN 'DELETE'
    ELSE 'UPDATE'
  END AS change_type,
  earlier.account_status AS old_status,
  later.account_status AS new_status,
  earlier.risk_score AS old_risk_score,
  later.risk_score AS new_risk_score
FROM earlier FULL JOIN clean_customers AS later USING (customer_id)
WHERE earlier IS DISTINCT FROM later
