-- uses: valid_merchant_versions
SELECT * EXCLUDE (version_rank) FROM valid_merchant_versions WHERE version_rank = 1
