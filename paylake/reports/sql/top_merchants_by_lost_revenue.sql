-- uses: payments, clean_merchants
WITH losses AS (
  SELECT
    date_trunc('month', paid_on)::DATE AS month_start,
    merchant_country, merchant_id, merchant_name,
    count(*) AS failed_count,
    sum(cents) AS lost
  FROM payments JOIN clean_merchants USING (merchant_id)
  WHERE NOT approved AND paid_on IS NOT NULL
  GROUP BY ALL
)
SELECT
  month_start, merchant_country,
  row_number() OVER (market ORDER BY lost DESC, merchant_id)::INTEGER AS loss_rank,
  merchant_id, merchant_name, failed_count,
  lost / 100 AS lost_revenue_aud,
  round(10000 * lost / nullif(sum(lost) OVER market, 0)) / 100 AS share_pct
FROM losses
WINDOW market AS (PARTITION BY month_start, merchant_country)
QUALIFY loss_rank <= 10
