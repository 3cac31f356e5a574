-- uses: judged_merchants, valid_merchant_versions, clean_merchants
WITH earlier AS (
  SELECT * EXCLUDE (version_rank)
  FROM valid_merchant_versions
  SEMI JOIN (
    SELECT merchant_id, min(version_rank) AS version_rank
    FROM judged_merchants
    WHERE load_timestamp < TIMESTAMP '2025-06-01'
    GROUP BY merchant_id
  ) USING (merchant_id, version_rank)
)
SELECT
  merchant_id,
  CASE
    WHEN earlier.merchant_id IS NULL THEN 'INSERT'
    WHEN later.merchant_id IS NULL THEN 'DELETE'
    ELSE 'UPDATE'
  END AS change_type,
  earlier.merchant_account_status AS old_status,
  later.merchant_account_status AS new_status,
  earlier.merchant_risk_level AS old_risk_level,
  later.merchant_risk_level AS new_risk_level
FROM earlier FULL JOIN clean_merchants AS later USING (merchant_id)
WHERE earlier IS DISTINCT FROM later
