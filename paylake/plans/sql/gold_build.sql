-- uses: silver_counts, fact_quality
SELECT
  '=== GOLD LAYER BUILD COMPLETE ===' AS status,
  max(clean_rows) FILTER (entity = 'CUSTOMERS') AS customers,
  max(clean_rows) FILTER (entity = 'MERCHANTS') AS merchants,
  max(clean_rows) FILTER (entity = 'LOGS') AS log_aggregations,
  max(clean_rows) FILTER (entity = 'TRANSACTIONS') AS transactions,
  (SELECT total_revenue_aud FROM fact_quality) AS total_revenue_aud
FROM silver_counts
