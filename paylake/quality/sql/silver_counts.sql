-- uses: clean_customers, clean_merchants, clean_transactions, clean_logs
-- uses: customer_rejects, merchant_rejects, transaction_rejects
FROM (
  SELECT 'CUSTOMERS', count(*), (SELECT count(*) FROM customer_rejects) FROM clean_customers
  UNION ALL
  SELECT 'MERCHANTS', count(*), (SELECT count(*) FROM merchant_rejects) FROM clean_merchants
  UNION ALL
  SELECT 'TRANSACTIONS', count(*), (SELECT count(*) FROM transaction_rejects)
  FROM clean_transactions
  UNION ALL
  SELECT 'LOGS', count(*), NULL FROM clean_logs
) AS counts (entity, clean_rows, reject_rows)
