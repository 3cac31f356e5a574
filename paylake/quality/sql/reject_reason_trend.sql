-- uses: judged_customers, judged_merchants, judged_transactions
WITH versions AS (
  SELECT 'CUSTOMERS' AS entity, load_timestamp, version_rank, reject_reason FROM judged_customers
  UNION ALL
  SELECT 'MERCHANTS', load_timestamp, version_rank, reject_reason FROM judged_merchants
  UNION ALL
  SELECT 'TRANSACTIONS', load_timestamp, version_rank, nullif(nullif(outcome, 'CLEAN'), 'DROPPED')
  FROM judged_transactions
),
newest AS (
  SELECT
    entity,
    date_trunc('month', load_timestamp)::DATE AS load_month,
    reject_reason,
    count(*) OVER (PARTITION BY entity, load_month) AS judged_count
  FROM versions
  WHERE version_rank = 1
)
SELECT
  entity, load_month, reject_reason,
  count(*) AS reject_count,
  judged_count,
  round(10000 * reject_count / judged_count) / 100 AS reject_pct
FROM newest
WHERE reject_reason IS NOT NULL
GROUP BY entity, load_month, reject_reason, judged_count
