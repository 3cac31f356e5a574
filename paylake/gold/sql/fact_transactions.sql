-- uses: payments
SELECT
  transaction_id, merchant_id, customer_id, transaction_date, paid_on AS transaction_date_key,
  payment_type, transaction_status, failure_category, is_fraud, amount_usd, amount_aud, fx_rate,
  bank_name, load_timestamp AS src_load_timestamp
FROM payments
