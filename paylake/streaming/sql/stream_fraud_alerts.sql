-- uses: valid_transaction_versions, clean_customers, clean_merchants
SELECT DISTINCT
  transaction_id, customer_id, merchant_id,
  customer_country, risk_score, merchant_country, merchant_risk_level,
  (risk_score > 700 OR NOT uses_twofactor_auth) IS TRUE AS high_risk_customer
FROM valid_transaction_versions
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN clean_merchants USING (merchant_id)
WHERE is_fraud
