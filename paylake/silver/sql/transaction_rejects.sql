-- uses: judged_transactions
SELECT * EXCLUDE (known_currency, rate, known_status, failure_category, version_rank)
  RENAME (outcome AS reject_reason)
FROM judged_transactions
WHERE version_rank = 1 AND outcome NOT IN ('CLEAN', 'DROPPED')
