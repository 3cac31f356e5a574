WITH ids (table_name, id) AS (
  SELECT 'bronze_merchant', merchant_id FROM bronze_merchant
  UNION ALL SELECT 'bronze_customer', customer_id::VARCHAR FROM bronze_customer
  UNION ALL SELECT 'bronze_transaction', transaction_id FROM bronze_transaction
  UNION ALL SELECT 'bronze_log', log_id FROM bronze_log
)
SELECT
  table_name,
  count(ids.table_name) AS row_count,
  count(DISTINCT id) AS distinct_ids,
  row_count - count(id) AS null_ids
FROM unnest(['bronze_merchant', 'bronze_customer', 'bronze_transaction', 'bronze_log'])
  AS inputs (table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
