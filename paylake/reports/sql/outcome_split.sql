-- uses: recent_payments
SELECT
  if(approved, 'APPROVED', 'FAILED') AS outcome,
  count(*) AS txn_count,
  if(approved, sum(cents), 0) / 100 AS revenue_gained_aud,
  if(approved, 0, sum(cents)) / 100 AS revenue_lost_aud
FROM recent_payments
GROUP BY approved
