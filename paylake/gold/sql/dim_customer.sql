-- uses: clean_customers
SELECT
  customer_id, customer_age, customer_country, primary_payment_method, account_status,
  risk_score, uses_twofactor_auth, account_created_date
FROM clean_customers
