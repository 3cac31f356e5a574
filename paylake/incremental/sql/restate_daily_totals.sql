-- uses: earlier_clean_transactions, clean_transactions
WITH both_states AS (
  SELECT *, if(transaction_status = 'APPROVED', round(amount_aud * 100), 0)::HUGEINT AS cents
  FROM (
    SELECT *, true AS is_old FROM earlier_clean_transactions
    UNION ALL
    SELECT *, false FROM clean_transactions
  )
  WHERE transaction_date IS NOT NULL
)
SELECT
  transaction_date::DATE AS transaction_date_key,
  count(*) FILTER (is_old) AS old_count,
  count(*) FILTER (NOT is_old) AS new_count,
  sum(if(is_old, cents, 0)) / 100 AS old_approved_aud,
  sum(if(is_old, 0, cents)) / 100 AS new_approved_aud,
  old_count <> new_count OR old_approved_aud <> new_approved_aud AS restated
FROM both_states
GROUP BY transaction_date_key
