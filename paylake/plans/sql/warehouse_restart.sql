-- uses: gold_counts
FROM gold_counts
