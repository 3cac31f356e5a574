-- uses: payments
SELECT
  'Data Quality Summary' AS check_name,
  count(*) AS total_transactions,
  sum(is_fraud)::BIGINT AS fraud_count,
  sum(approved)::BIGINT AS approved_count,
  sum(NOT approved)::BIGINT AS failed_count,
  sum(cents) / 100 AS total_revenue_aud
FROM payments
