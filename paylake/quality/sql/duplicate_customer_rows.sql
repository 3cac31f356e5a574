-- uses: judged_customers
SELECT
  * EXCLUDE (version_rank, reject_reason),
  count(customer_id) OVER (PARTITION BY customer_id) AS versions,
  version_rank
FROM judged_customers
QUALIFY versions > 1
