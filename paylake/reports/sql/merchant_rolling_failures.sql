-- uses: payments
SELECT DISTINCT
  merchant_id,
  paid_on AS transaction_date_key,
  count(*) OVER (PARTITION BY merchant_id, paid_on) AS day_count,
  count(*) OVER lookback AS lookback_count,
  round(10000 * sum(NOT approved) OVER lookback / lookback_count) / 100 AS failure_rate_pct,
  round(10000 * sum(is_fraud) OVER lookback / lookback_count) / 100 AS fraud_rate_pct
FROM payments
WHERE paid_on IS NOT NULL
WINDOW lookback AS (PARTITION BY merchant_id ORDER BY paid_on RANGE INTERVAL 30 DAYS PRECEDING)
