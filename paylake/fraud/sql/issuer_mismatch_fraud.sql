-- uses: payments, clean_customers
SELECT
  bank_name,
  CASE
    WHEN coalesce(bank_name, '') = '' OR coalesce(customer_bank_name, '') = '' THEN 'UNKNOWN'
    WHEN bank_name = customer_bank_name THEN 'SAME'
    ELSE 'DIFFERENT'
  END AS issuer_match,
  count(*) AS transaction_count,
  count(*) FILTER (is_fraud) AS fraud_count,
  round(10000 * sum(is_fraud) / count(*)) / 100 AS fraud_rate_pct,
  sum(if(is_fraud, cents, 0)) / 100 AS fraud_amount_aud
FROM payments LEFT JOIN clean_customers USING (customer_id)
GROUP BY ALL
