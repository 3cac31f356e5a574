-- uses: clean_transactions
FROM clean_transactions WHERE transaction_status = 'FRAUD_DETECTED'
