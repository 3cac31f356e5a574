-- uses: valid_customer_versions
WITH one_per_load AS (
  SELECT DISTINCT ON (customer_id, load_timestamp)
    *, (customer_country, account_status, risk_score, uses_twofactor_auth) AS tracked
  FROM valid_customer_versions
  WHERE load_timestamp IS NOT NULL
  ORDER BY version_rank
),
starts AS (
  FROM one_per_load
  QUALIFY tracked IS DISTINCT FROM
    lag(tracked) OVER (PARTITION BY customer_id ORDER BY load_timestamp)
)
SELECT
  customer_id,
  load_timestamp AS valid_from,
  lead(load_timestamp) OVER (PARTITION BY customer_id ORDER BY load_timestamp) AS valid_to,
  valid_to IS NULL AS is_current,
  customer_country, account_status, risk_score, uses_twofactor_auth
FROM starts
