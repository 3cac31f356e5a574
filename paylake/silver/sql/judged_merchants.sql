-- Every raw merchant row with its rank among the versions of its id and its reject reason.
SELECT
  *,
  row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY load_timestamp DESC NULLS LAST, merchant_name, merchant_country,
      merchant_category_code, processing_tier, merchant_account_status, merchant_risk_level,
      merchant_bank_name, registration_date
  ) AS version_rank,
  merchant_category_code BETWEEN 5000 AND 5999 AS category_ok,
  upper(trim(merchant_account_status, ' ')) IN ('ACTIVE', 'SUSPENDED', 'PENDING') AS status_ok,
  upper(trim(merchant_risk_level, ' ')) IN ('LOW', 'MEDIUM', 'HIGH') AS risk_ok,
  CASE
    WHEN merchant_id IS NULL THEN 'ID_NULL'
    WHEN merchant_country IS NULL THEN 'COUNTRY_NULL'
    WHEN category_ok IS NOT TRUE THEN 'MCC_INVALID'
    WHEN status_ok IS NOT TRUE THEN 'STATUS_INVALID'
    WHEN risk_ok IS NOT TRUE THEN 'RISK_INVALID'
  END AS reject_reason
FROM bronze_merchant
