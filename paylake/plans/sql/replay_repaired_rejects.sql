-- uses: judged_transactions, booking_rates
WITH repairable AS (
  SELECT
    *,
    currency AS raw_currency,
    -- Upper case sorts first, so the repaired row also wins a tie in load time.
    coalesce(load_timestamp <= TIMESTAMP '2025-07-03', false) AS repair_wins
  FROM judged_transactions
  JOIN booking_rates AS repaired (repaired_currency, repaired_rate)
    ON repaired_currency = upper(regexp_replace(currency, '[^A-Za-z]', '', 'g'))
  WHERE version_rank = 1 AND outcome = 'CURRENCY_INVALID'
)
SELECT
  transaction_id, raw_currency, fate AS outcome,
  if(fate = 'CLEAN', repaired_currency, NULL) AS currency,
  if(fate = 'CLEAN', round(amount_usd::VARCHAR::DECIMAL(33, 18) * repaired_rate, 2)::DOUBLE, NULL)
    AS amount_aud
FROM (
  SELECT
    *,
    CASE
      WHEN NOT repair_wins THEN 'CURRENCY_INVALID'
      WHEN transaction_status IS NULL THEN 'DROPPED'
      WHEN known_status IS NULL THEN 'STATUS_INVALID'
      ELSE 'CLEAN'
    END AS fate
  FROM repairable
)
