-- uses: standardized_logs
SELECT
  error_code,
  regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
  count(*) AS event_count,
  count(DISTINCT transaction_id) AS transaction_count,
  min(event_time) AS first_seen,
  max(event_time) AS last_seen
FROM standardized_logs
WHERE is_first_copy AND error_code <> 'NONE'
GROUP BY ALL
