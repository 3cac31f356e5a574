-- uses: valid_transaction_versions
SELECT * EXCLUDE (version_rank) FROM valid_transaction_versions WHERE version_rank = 1
