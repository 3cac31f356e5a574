-- uses: standardized_logs
WITH events AS (
  SELECT DISTINCT transaction_id, event_time, event_type
  FROM standardized_logs
  WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL
),
steps AS (
  SELECT
    event_type AS from_type,
    lead(event_type, 1, 'END') OVER journey AS to_type,
    date_diff('microsecond', event_time, lead(event_time) OVER journey) AS gap
  FROM events
  WINDOW journey AS (PARTITION BY transaction_id ORDER BY event_time, event_type)
)
SELECT
  from_type, to_type,
  count(*) AS transitions,
  sum(gap) / count(gap) / 1e6 AS avg_gap_seconds,
  max(gap) / 1e6 AS max_gap_seconds
FROM steps
GROUP BY ALL
