-- Every raw log row, standardized, with its rank within its payment (latest first) and a flag on
-- one row of each event.
SELECT
  log_id, transaction_id, event_time,
  coalesce(types.code, 'OTHER') AS event_type,
  coalesce(nullif(upper(trim(raw.error_code, ' ')), ''), 'NONE') AS error_code,
  coalesce(nullif(trim(raw.error_message, ' '), ''), 'NONE') AS error_message,
  upper(trim(raw.system_component, ' ')) AS system_component,
  load_timestamp,
  row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_time DESC NULLS FIRST, load_timestamp DESC NULLS FIRST, log_id,
      raw.event_type, raw.error_code, raw.error_message, raw.system_component
  ) AS recency,
  row_number() OVER (
    PARTITION BY log_id, transaction_id, event_time,
      raw.event_type, raw.error_code, raw.error_message, raw.system_component
  ) = 1 AS is_first_copy
FROM bronze_log AS raw
LEFT JOIN unnest([
  'TRANSACTION_START', 'VALIDATION', 'PROCESSING', 'COMPLETION', 'ERROR', 'FRAUD_DETECTION'
]) AS types (code)
  ON types.code = upper(trim(raw.event_type, ' '))
