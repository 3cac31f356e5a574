SELECT count(is_log) AS log_rows, count(DISTINCT transaction_id) AS txn_rows
FROM (
  SELECT true AS is_log FROM bronze_log
  UNION ALL BY NAME
  SELECT transaction_id FROM bronze_transaction
)
