-- Every raw customer row that is valid on its own, standardized.
-- uses: judged_customers
SELECT
  customer_id,
  customer_age::INTEGER AS customer_age,
  upper(trim(customer_country, ' ')) AS customer_country,
  coalesce(statuses.code, 'UNKNOWN') AS account_status,
  if(trim(primary_payment_method, ' ') <> '', coalesce(methods.code, 'OTHER'), NULL)
    AS primary_payment_method,
  risk_score::INTEGER AS risk_score,
  uses_twofactor_auth,
  account_created_date,
  upper(trim(customer_bank_name, ' ')) AS customer_bank_name,
  load_timestamp,
  version_rank
FROM judged_customers
LEFT JOIN unnest(['ACTIVE', 'SUSPENDED', 'CLOSED']) AS statuses (code)
  ON statuses.code = upper(trim(account_status, ' '))
LEFT JOIN unnest([
  'CREDIT_CARD', 'DEBIT_CARD', 'PAYPAL', 'APPLE_PAY', 'GOOGLE_PAY', 'BANK_TRANSFER'
]) AS methods (code)
  ON methods.code = upper(trim(primary_payment_method, ' '))
WHERE reject_reason IS NULL
