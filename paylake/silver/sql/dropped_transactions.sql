-- uses: judged_transactions
SELECT
  * EXCLUDE (known_currency, rate, known_status, failure_category, version_rank, outcome),
  if(currency IS NULL, 'CURRENCY_INVALID', 'STATUS_INVALID') AS undecided_rule
FROM judged_transactions
WHERE version_rank = 1 AND outcome = 'DROPPED'
