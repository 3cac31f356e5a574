-- uses: customer_fraud_bands
FROM customer_fraud_bands
