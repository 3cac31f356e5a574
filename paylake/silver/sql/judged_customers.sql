-- Every raw customer row with its rank among the versions of its id and its reject reason.
SELECT
  *,
  row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_timestamp DESC NULLS LAST, customer_age, customer_country,
      primary_payment_method, account_status, risk_score, uses_twofactor_auth,
      account_created_date, customer_bank_name
  ) AS version_rank,
  CASE
    WHEN customer_id IS NULL THEN 'ID_NULL'
    WHEN customer_country IS NULL THEN 'COUNTRY_NULL'
    WHEN customer_age IS NULL THEN 'AGE_NOT_NUMERIC'
    WHEN customer_age NOT BETWEEN 18 AND 100 THEN 'AGE_OUT_OF_RANGE'
    WHEN risk_score IS NULL THEN 'RISK_NOT_NUMERIC'
    WHEN risk_score NOT BETWEEN 100 AND 850 THEN 'RISK_OUT_OF_RANGE'
  END AS reject_reason
FROM bronze_customer
