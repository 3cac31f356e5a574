-- uses: valid_customer_versions
SELECT * EXCLUDE (version_rank) FROM valid_customer_versions WHERE version_rank = 1
