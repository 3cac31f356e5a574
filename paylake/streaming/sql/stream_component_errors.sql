-- uses: standardized_logs
SELECT
  time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(earlier_by) AS window_start,
  system_component,
  count(*) AS event_count,
  count(*) FILTER (error_code <> 'NONE') AS error_count,
  round(10000 * error_count / event_count) / 100 AS error_rate_pct
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier_by FROM standardized_logs)
WHERE is_first_copy AND event_time IS NOT NULL
GROUP BY window_start, system_component
