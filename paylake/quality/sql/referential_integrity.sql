-- uses: clean_customers, clean_merchants, clean_transactions, clean_logs
SELECT 'Transactions with invalid merchant_id' AS check_type, count(*) AS count
FROM clean_transactions ANTI JOIN clean_merchants USING (merchant_id)
UNION ALL
SELECT 'Transactions with invalid customer_id', count(*)
FROM clean_transactions ANTI JOIN clean_customers USING (customer_id)
UNION ALL
SELECT 'Logs without matching transaction', count(*)
FROM clean_logs ANTI JOIN clean_transactions USING (transaction_id)
