-- uses: clean_logs
SELECT
  transaction_id,
  1::BIGINT AS total_log_events,
  event_time AS first_event_time,
  event_time AS last_event_time,
  (error_code <> 'NONE')::INTEGER AS has_error,
  (event_type = 'FRAUD_DETECTION')::INTEGER AS has_fraud_detection,
  nullif(error_code, 'NONE') AS last_error_code,
  nullif(error_message, 'No error message') AS last_error_message,
  system_component AS last_system_component
FROM clean_logs
