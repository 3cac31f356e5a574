WITH trimmed AS (
  SELECT
    customer_id, customer_country, load_timestamp,
    regexp_extract(customer_age, '^ *([+-]?\d{1,18}(\.\d+)?) *$', 1) AS age_text,
    regexp_extract(risk_score, '^ *([+-]?\d{1,18}(\.\d+)?) *$', 1) AS risk_text,
    regexp_extract(account_created_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS date_text,
    lower(trim(uses_twofactor_auth, ' ')) AS flag_text
  FROM customer_intake
)
SELECT
  customer_id,
  round(nullif(age_text, '')::DECIMAL(38, 19))::BIGINT AS customer_age,
  round(nullif(risk_text, '')::DECIMAL(38, 19))::BIGINT AS risk_score,
  CASE
    WHEN flag_text IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
    WHEN flag_text IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
  END AS uses_twofactor_auth,
  if(date_text >= '0001', try_cast(date_text AS DATE), NULL) AS account_created_date,
  load_timestamp,
  CASE
    WHEN customer_id IS NULL THEN 'ID_NULL'
    WHEN customer_country IS NULL THEN 'COUNTRY_NULL'
    WHEN customer_age IS NULL THEN 'AGE_NOT_NUMERIC'
    WHEN customer_age NOT BETWEEN 18 AND 100 THEN 'AGE_OUT_OF_RANGE'
    WHEN risk_score IS NULL THEN 'RISK_NOT_NUMERIC'
    WHEN risk_score NOT BETWEEN 100 AND 850 THEN 'RISK_OUT_OF_RANGE'
  END AS reject_reason
FROM trimmed
