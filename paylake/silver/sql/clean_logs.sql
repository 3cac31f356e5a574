-- uses: standardized_logs, clean_transactions
SELECT DISTINCT ON (transaction_id) * EXCLUDE (recency, is_first_copy)
FROM standardized_logs SEMI JOIN clean_transactions USING (transaction_id)
WHERE log_id IS NOT NULL
ORDER BY recency
