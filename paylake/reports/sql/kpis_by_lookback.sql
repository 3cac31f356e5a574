-- uses: payments
SELECT
  lookback_days,
  round(10000 * sum(approved) / count(*)) / 100 AS success_rate_pct,
  sum(cents * approved::INTEGER) / 100 AS approved_revenue_aud,
  sum(NOT approved)::BIGINT AS failure_count,
  sum(is_fraud)::BIGINT AS fraud_incidents
FROM unnest([30, 90, 180, 365]) AS choices (lookback_days)
LEFT JOIN payments ON DATE '2025-06-30' - paid_on BETWEEN 0 AND lookback_days
GROUP BY lookback_days
