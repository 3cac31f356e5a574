-- uses: clean_transactions, clean_customers, customer_history
SELECT
  transaction_id, paid.customer_id, transaction_date, is_fraud,
  past.risk_score AS risk_score_then,
  past.account_status AS account_status_then,
  present.risk_score AS risk_score_now
FROM clean_transactions AS paid
LEFT JOIN clean_customers AS present USING (customer_id)
LEFT JOIN customer_history AS past
  ON past.customer_id = paid.customer_id
  AND transaction_date >= valid_from
  AND transaction_date < coalesce(valid_to, 'infinity')
