-- Every raw payment row that is valid on its own, standardized.
-- uses: judged_transactions
SELECT
  transaction_id, merchant_id, customer_id, transaction_date, amount_usd,
  known_currency AS currency,
  round(amount_usd::VARCHAR::DECIMAL(33, 18) * rate, 2)::DOUBLE AS amount_aud,
  rate::DOUBLE AS fx_rate,
  coalesce(methods.code, 'OTHER') AS payment_type,
  known_status AS transaction_status,
  failure_category = 'FRAUD' AS is_fraud,
  failure_category,
  upper(trim(bank_name, ' ')) AS bank_name,
  load_timestamp,
  version_rank
FROM judged_transactions
LEFT JOIN unnest([
  'CREDIT_CARD', 'DEBIT_CARD', 'PAYPAL', 'APPLE_PAY', 'GOOGLE_PAY', 'BANK_TRANSFER'
]) AS methods (code)
  ON methods.code = regexp_replace(payment_type, '[^A-Z0-9]+', '_', 'g')
WHERE outcome = 'CLEAN'
