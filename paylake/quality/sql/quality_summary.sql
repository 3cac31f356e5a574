-- uses: silver_counts
WITH raw (entity, table_name, raw_rows) AS (
  SELECT 'CUSTOMERS', 'CUSTOMERS', count(*) FROM bronze_customer
  UNION ALL SELECT 'MERCHANTS', 'MERCHANTS', count(*) FROM bronze_merchant
  UNION ALL SELECT 'TRANSACTIONS', 'TRANSACTIONS', count(*) FROM bronze_transaction
  UNION ALL SELECT 'LOGS', 'TRANSACTION_LOGS', count(*) FROM bronze_log
)
SELECT
  table_name,
  unnest([
    'Bronze Total',
    'Silver Clean',
    if(entity = 'LOGS', 'Orphaned (removed)', 'Silver Rejects'),
    'Clean %'
  ]) AS metric,
  unnest([
    raw_rows,
    clean_rows,
    coalesce(reject_rows, raw_rows - clean_rows),
    round(10000 * clean_rows / nullif(raw_rows, 0)) / 100
  ]) AS value
FROM raw JOIN silver_counts USING (entity)
ORDER BY table_name, metric
