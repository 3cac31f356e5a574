-- uses: customer_fraud_bands
FROM customer_fraud_bands
ORDER BY fraud_share_pct DESC, fraud_txns DESC, total_txns DESC, customer_id
LIMIT 20
