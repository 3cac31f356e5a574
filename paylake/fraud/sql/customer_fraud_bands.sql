-- uses: recent_payments
SELECT
  customer_id,
  count(*) AS total_txns,
  count(*) FILTER (is_fraud) AS fraud_txns,
  round(10000 * fraud_txns / total_txns) / 100 AS fraud_share_pct,
  sum(if(approved, cents, 0)) / 100 AS approved_amount_aud,
  sum(cents) / 100 AS total_amount_aud,
  round(sum(cents) / total_txns) / 100 AS avg_amount_aud,
  CASE
    WHEN fraud_txns >= least(5, 0.2 * total_txns) THEN 'HIGH'
    WHEN fraud_txns >= least(2, 0.1 * total_txns) THEN 'MEDIUM'
    ELSE 'LOW'
  END AS risk_band
FROM recent_payments
GROUP BY customer_id
HAVING bool_or(is_fraud)
