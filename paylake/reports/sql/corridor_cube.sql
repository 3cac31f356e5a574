-- uses: payments, clean_customers, clean_merchants
SELECT
  grouping(customer_country, merchant_country, payment_type)::INTEGER AS total_level,
  customer_country, merchant_country, payment_type,
  count(*) AS transaction_count,
  count(*) FILTER (customer_country = merchant_country) AS domestic_count,
  round(10000 * count(*) FILTER (NOT approved) / count(*)) / 100 AS failure_rate_pct,
  sum(if(approved, cents, 0)) / 100 AS approved_aud,
  sum(if(approved, 0, cents)) / 100 AS lost_aud
FROM payments
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN clean_merchants USING (merchant_id)
GROUP BY CUBE (customer_country, merchant_country, payment_type)
HAVING count(*) > 0
