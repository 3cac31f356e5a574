-- Clean payments with the shorthands that most reports need.
-- uses: clean_transactions
SELECT
  *,
  transaction_date::DATE AS paid_on,
  transaction_status = 'APPROVED' AS approved,
  round(amount_aud * 100)::HUGEINT AS cents
FROM clean_transactions
