-- Every raw payment row with its rank among the versions of its id and its outcome if it were
-- the newest: CLEAN, a reject reason or DROPPED.
-- uses: booking_rates
WITH statuses (known_status, failure_category) AS (
  VALUES ('APPROVED', 'NONE'), ('DECLINED', 'DECLINED'), ('TIMED_OUT', 'TIMEOUT'),
    ('FRAUD_DETECTED', 'FRAUD'), ('ERROR', 'SYSTEM_ERROR')
)
SELECT
  *,
  row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_timestamp DESC NULLS FIRST, merchant_id, customer_id, transaction_date,
      amount_usd, currency, payment_type, transaction_status, bank_name
  ) AS version_rank,
  CASE
    WHEN transaction_id IS NULL THEN 'TXN_ID_NULL'
    WHEN merchant_id IS NULL THEN 'MERCHANT_ID_NULL'
    WHEN customer_id IS NULL THEN 'CUSTOMER_ID_NULL'
    WHEN amount_usd IS NULL THEN 'AMOUNT_NULL'
    WHEN NOT (isfinite(amount_usd) AND amount_usd > 0) THEN 'AMOUNT_INVALID'
    WHEN currency IS NOT NULL AND known_currency IS NULL THEN 'CURRENCY_INVALID'
    WHEN transaction_status IS NOT NULL AND known_status IS NULL THEN 'STATUS_INVALID'
    WHEN currency IS NULL OR transaction_status IS NULL THEN 'DROPPED'
    ELSE 'CLEAN'
  END AS outcome
FROM bronze_transaction
LEFT JOIN booking_rates ON known_currency = regexp_replace(currency, '[^A-Z]', '', 'g')
LEFT JOIN statuses ON known_status = upper(trim(transaction_status, ' '))
