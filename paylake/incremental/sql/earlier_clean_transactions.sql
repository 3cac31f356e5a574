-- The clean payments as they stood before the default cutoff.
-- uses: judged_transactions, valid_transaction_versions
SELECT * EXCLUDE (version_rank)
FROM valid_transaction_versions
SEMI JOIN (
  SELECT transaction_id, min(version_rank) AS version_rank
  FROM judged_transactions
  WHERE load_timestamp < TIMESTAMP '2025-06-01'
  GROUP BY transaction_id
) USING (transaction_id, version_rank)
