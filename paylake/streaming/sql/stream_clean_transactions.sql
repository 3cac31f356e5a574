-- uses: clean_transactions
FROM clean_transactions
