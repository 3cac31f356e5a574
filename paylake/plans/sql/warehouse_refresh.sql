-- uses: bronze_load, silver_counts, gold_counts
WITH silver AS (
  FROM silver_counts
  JOIN (
    VALUES ('CUSTOMERS', 'dim_customer'), ('MERCHANTS', 'dim_merchant'),
      ('TRANSACTIONS', 'fact_transaction'), ('LOGS', 'dim_transaction_log')
  ) AS stored (entity, table_name) USING (entity)
)
SELECT 'bronze' AS layer, table_name, row_count FROM bronze_load
UNION ALL
SELECT 'silver', table_name, clean_rows FROM silver
UNION ALL
SELECT 'silver', table_name || '_rejects', reject_rows FROM silver WHERE entity <> 'LOGS'
UNION ALL
SELECT 'gold', table_name, row_count FROM gold_counts
