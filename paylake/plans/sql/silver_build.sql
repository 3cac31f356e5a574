-- uses: silver_counts
FROM silver_counts
