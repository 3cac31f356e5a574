-- uses: standardized_logs, clean_transactions
SELECT
  transaction_id,
  count(*) AS total_log_events,
  min(event_time) AS first_event_time,
  max(event_time) AS last_event_time,
  bool_or(error_code <> 'NONE')::INTEGER AS has_error,
  bool_or(event_type = 'FRAUD_DETECTION')::INTEGER AS has_fraud_detection,
  max(nullif(error_code, 'NONE')) AS last_error_code,
  max(nullif(error_message, 'No error message')) AS last_error_message,
  first(system_component ORDER BY event_time DESC, system_component DESC) AS last_system_component
FROM standardized_logs SEMI JOIN clean_transactions USING (transaction_id)
WHERE is_first_copy AND log_id IS NOT NULL
GROUP BY transaction_id
