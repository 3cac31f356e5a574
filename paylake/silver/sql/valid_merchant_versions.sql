-- Every raw merchant row that is valid on its own, standardized.
-- uses: judged_merchants
SELECT judged_merchants.* EXCLUDE (category_ok, status_ok, risk_ok, reject_reason) REPLACE (
  upper(trim(regexp_replace(merchant_name, '[[:space:]]+', ' ', 'g'), ' ')) AS merchant_name,
  upper(trim(merchant_country, ' ')) AS merchant_country,
  merchant_category_code::INTEGER AS merchant_category_code,
  coalesce(tiers.code, 'STANDARD') AS processing_tier,
  upper(trim(merchant_account_status, ' ')) AS merchant_account_status,
  upper(trim(merchant_risk_level, ' ')) AS merchant_risk_level,
  upper(trim(merchant_bank_name, ' ')) AS merchant_bank_name
)
FROM judged_merchants
LEFT JOIN unnest(['PREMIUM', 'STANDARD', 'BASIC']) AS tiers (code)
  ON tiers.code = upper(trim(processing_tier, ' '))
WHERE reject_reason IS NULL
