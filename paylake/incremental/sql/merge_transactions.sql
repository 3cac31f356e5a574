-- uses: earlier_clean_transactions, clean_transactions
SELECT
  transaction_id,
  CASE
    WHEN earlier.transaction_id IS NULL THEN 'INSERT'
    WHEN later.transaction_id IS NULL THEN 'DELETE'
    ELSE 'UPDATE'
  END AS change_type,
  earlier.transaction_status AS old_status,
  later.transaction_status AS new_status,
  earlier.amount_aud AS old_amount_aud,
  later.amount_aud AS new_amount_aud
FROM earlier_clean_transactions AS earlier
FULL JOIN clean_transactions AS later USING (transaction_id)
WHERE earlier IS DISTINCT FROM later
