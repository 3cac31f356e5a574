-- uses: payments, dim_customer, dim_merchant, dim_log_agg
SELECT
  transaction_id, transaction_date, paid_on AS transaction_date_key,
  dim_customer.customer_id, customer_country, customer_age, risk_score AS customer_risk_score,
  uses_twofactor_auth, account_status AS customer_account_status,
  primary_payment_method AS customer_primary_payment_method,
  dim_merchant.merchant_id, merchant_name, merchant_country, merchant_category_code,
  merchant_risk_level, processing_tier, merchant_account_status,
  payment_type, transaction_status, failure_category, is_fraud,
  amount_usd, amount_aud, fx_rate, bank_name,
  total_log_events, has_error, has_fraud_detection,
  last_error_code, last_error_message, last_system_component,
  approved::INTEGER AS is_approved,
  (NOT approved)::INTEGER AS is_failed,
  if(customer_country = merchant_country, 'Domestic', 'International') AS transaction_type
FROM payments
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_merchant USING (merchant_id)
LEFT JOIN dim_log_agg USING (transaction_id)
