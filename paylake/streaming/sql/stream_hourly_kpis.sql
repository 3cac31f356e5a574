-- uses: payments
SELECT
  date_trunc('hour', transaction_date) AS hour_start,
  count(*) AS transaction_count,
  round(10000 * sum(approved) / count(*)) / 100 AS success_rate_pct,
  sum(if(approved, cents, 0)) / 100 AS approved_revenue_aud,
  count(*) FILTER (NOT approved) AS failure_count,
  count(*) FILTER (is_fraud) AS fraud_incidents
FROM payments
WHERE transaction_date IS NOT NULL
GROUP BY hour_start
