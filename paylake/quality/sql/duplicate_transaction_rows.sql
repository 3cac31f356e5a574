-- uses: judged_transactions
SELECT
  * EXCLUDE (known_currency, rate, known_status, failure_category, version_rank, outcome),
  count(transaction_id) OVER (PARTITION BY transaction_id) AS versions,
  version_rank
FROM judged_transactions
QUALIFY versions > 1
