-- uses: fact_transactions, dim_customer, dim_merchant
SELECT *, if(orphan_count = 0, '✓ PASS', '✗ FAIL') AS status
FROM (
  SELECT 'Orphaned Customers in Fact Table', count(*)
  FROM fact_transactions ANTI JOIN dim_customer USING (customer_id)
  UNION ALL
  SELECT 'Orphaned Merchants in Fact Table', count(*)
  FROM fact_transactions ANTI JOIN dim_merchant USING (merchant_id)
) AS checks (validation_check, orphan_count)
