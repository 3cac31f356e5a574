-- uses: payments, clean_customers
WITH members AS (
  SELECT
    customer_id,
    date_trunc('month', account_created_date)::DATE AS cohort_month,
    count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM clean_customers
)
SELECT
  cohort_month,
  date_diff('month', cohort_month, paid_on)::INTEGER AS month_offset,
  cohort_size,
  count(DISTINCT customer_id) AS active_customers,
  round(10000 * active_customers / cohort_size) / 100 AS retention_pct,
  sum(cents) / 100 AS approved_aud
FROM payments JOIN members USING (customer_id)
WHERE approved AND paid_on >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
