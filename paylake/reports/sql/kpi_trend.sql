-- uses: recent_payments
SELECT
  grain,
  date_trunc(grain, paid_on)::DATE AS period_start,
  round(10000 * sum(approved) / count(*)) / 100 AS success_rate_pct,
  sum(if(approved, cents, 0)) / 100 AS approved_revenue_aud,
  count(*) FILTER (NOT approved) AS failure_count,
  count(*) FILTER (is_fraud) AS fraud_incidents
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM recent_payments)
GROUP BY ALL
