-- uses: silver_counts
SELECT table_name, clean_rows AS row_count, table_type
FROM silver_counts
JOIN (
  VALUES
    ('CUSTOMERS', 'dim_customer', 'Dimension'),
    ('MERCHANTS', 'dim_merchant', 'Dimension'),
    ('LOGS', 'dim_transaction_log_agg', 'Dimension'),
    ('TRANSACTIONS', 'fact_transactions', 'Fact')
) AS star (entity, table_name, table_type) USING (entity)
ORDER BY table_type, table_name
