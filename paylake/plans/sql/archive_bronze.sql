-- uses: judged_merchants, judged_customers, judged_transactions, standardized_logs
WITH versions (table_name, load_timestamp, is_current) AS (
  SELECT 'bronze_merchant', load_timestamp, version_rank = 1 FROM judged_merchants
  UNION ALL SELECT 'bronze_customer', load_timestamp, version_rank = 1 FROM judged_customers
  UNION ALL SELECT 'bronze_transaction', load_timestamp, version_rank = 1 FROM judged_transactions
  UNION ALL
  SELECT
    'bronze_log',
    load_timestamp,
    log_id IS NOT NULL AND transaction_id IS NOT NULL
      AND row_number() OVER (PARTITION BY transaction_id ORDER BY log_id IS NULL, recency) = 1
  FROM standardized_logs
),
fates AS (
  SELECT table_name, (NOT is_current AND load_timestamp < TIMESTAMP '2025-04-01') IS TRUE AS moves
  FROM versions
)
SELECT
  table_name, count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows
FROM unnest(['bronze_merchant', 'bronze_customer', 'bronze_transaction', 'bronze_log'])
  AS inputs (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
