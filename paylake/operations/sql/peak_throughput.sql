-- uses: payments
SELECT DISTINCT ON (paid_on)
  paid_on AS transaction_date_key,
  count(*) OVER (PARTITION BY paid_on) AS transaction_count,
  round(10000 * transaction_count / 86400) / 10000 AS avg_tps,
  max(in_second) OVER (PARTITION BY paid_on) AS peak_tps,
  date_trunc('minute', transaction_date) AS peak_minute,
  count(*) OVER (PARTITION BY peak_minute) AS peak_minute_count
FROM (
  SELECT *, count(*) OVER (PARTITION BY date_trunc('second', transaction_date)) AS in_second
  FROM payments
  WHERE paid_on IS NOT NULL
)
ORDER BY peak_minute_count DESC, peak_minute
