-- uses: payments
WITH quotes AS (
  SELECT DISTINCT ON (quoted, quote_date)
    upper(trim(currency, ' ')) AS quoted, quote_date, rate_to_aud
  FROM fx_quote
  WHERE rate_to_aud > 0 AND quote_date IS NOT NULL
  ORDER BY load_timestamp DESC NULLS LAST, rate_to_aud
),
revalued AS (
  SELECT
    *,
    coalesce(round(amount_usd::VARCHAR::DECIMAL(26, 12) * rate_to_aud, 2) * 100, cents)::HUGEINT
      AS new_cents
  FROM payments ASOF LEFT JOIN quotes ON currency = quoted AND paid_on >= quote_date
  WHERE paid_on IS NOT NULL
)
SELECT
  currency,
  date_trunc('month', paid_on)::DATE AS month_start,
  count(*) AS transaction_count,
  count(rate_to_aud) AS quoted_count,
  sum(cents) / 100 AS booked_aud,
  sum(new_cents) / 100 AS revalued_aud,
  sum(new_cents - cents) / 100 AS difference_aud
FROM revalued
GROUP BY ALL
