WITH cut AS (
  SELECT *, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^,"]*),', 1) AS pieces
  FROM transaction_feed
),
unquoted AS (
  SELECT
    *,
    [nullif(if(piece ^@ '"', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces]
      AS fields
  FROM cut
),
judged AS (
  SELECT
    *,
    try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS BIGINT) AS payer,
    try_cast(
      regexp_extract(fields[4], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$')
      AS TIMESTAMP
    ) AS made_at,
    try_cast(regexp_extract(fields[5], '^-?\d+(\.\d+)?$') AS DOUBLE) AS amount,
    CASE
      WHEN raw_line = 'transaction_id,merchant_id,customer_id,transaction_date,amount_usd,'
        || 'currency,payment_type,transaction_status,bank_name' THEN 'HEADER'
      WHEN len(pieces) <> 9 OR array_to_string(pieces, ',') <> raw_line THEN 'BAD_SHAPE'
      WHEN list_count(fields[3:5])
        > (payer IS NOT NULL)::INTEGER
        + (year(made_at) > 0 IS TRUE)::INTEGER
        + (amount IS NOT NULL)::INTEGER THEN 'BAD_VALUE'
      ELSE 'LOADED'
    END AS outcome
  FROM unquoted
),
loaded AS (
  SELECT
    line_id,
    fields[1] AS transaction_id,
    fields[2] AS merchant_id,
    payer AS customer_id,
    made_at AS transaction_date,
    amount AS amount_usd,
    fields[6] AS currency,
    fields[7] AS payment_type,
    fields[8] AS transaction_status,
    fields[9] AS bank_name,
    received_at AS load_timestamp
  FROM judged
  WHERE outcome = 'LOADED'
)
SELECT line_id, outcome, loaded.* EXCLUDE (line_id) FROM judged LEFT JOIN loaded USING (line_id)
