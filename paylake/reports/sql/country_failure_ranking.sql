-- uses: recent_payments, clean_customers
WITH countries (customer_country, display_name) AS (
  VALUES ('AU', 'Australia'), ('US', 'United States'), ('UK', 'United Kingdom'),
    ('GB', 'United Kingdom'), ('CA', 'Canada'), ('FR', 'France'), ('DE', 'Germany'),
    ('BR', 'Brazil'), ('IN', 'India'), ('JP', 'Japan'), ('SG', 'Singapore')
)
SELECT
  customer_country AS iso2,
  count(*) FILTER (NOT approved) AS failures,
  count(*) FILTER (failure_category = 'DECLINED') AS declined,
  count(*) FILTER (failure_category = 'TIMEOUT') AS timed_out,
  count(*) FILTER (failure_category = 'FRAUD') AS fraud_detected,
  count(*) FILTER (failure_category = 'SYSTEM_ERROR') AS error_events,
  coalesce(display_name, customer_country) AS country_name
FROM recent_payments
JOIN clean_customers USING (customer_id)
LEFT JOIN countries USING (customer_country)
GROUP BY ALL
ORDER BY failures DESC, iso2
