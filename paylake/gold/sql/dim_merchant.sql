-- uses: clean_merchants
SELECT * EXCLUDE (load_timestamp) FROM clean_merchants
