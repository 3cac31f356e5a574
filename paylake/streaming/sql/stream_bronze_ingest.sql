SELECT
  load_timestamp::DATE AS load_date,
  count(*) AS row_count,
  count(DISTINCT log_id) AS distinct_log_ids,
  min(event_time) AS first_event_time,
  max(event_time) AS last_event_time
FROM bronze_log
GROUP BY load_date
