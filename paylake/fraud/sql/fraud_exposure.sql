-- uses: clean_transactions
WITH RECURSIVE sides (party_type, party_id, partner_type, partner_id, is_fraud) AS (
  SELECT 'CUSTOMER', customer_id::VARCHAR, 'MERCHANT', merchant_id, is_fraud
  FROM clean_transactions
  UNION ALL
  SELECT 'MERCHANT', merchant_id, 'CUSTOMER', customer_id::VARCHAR, is_fraud
  FROM clean_transactions
),
scores (step, party_type, party_id, transaction_count, fraud_share, exposure) AS (
  SELECT 0, party_type, party_id, count(*), avg(is_fraud::INTEGER), avg(is_fraud::INTEGER)
  FROM sides
  GROUP BY party_type, party_id
  UNION ALL
  SELECT
    step + 1, sides.party_type, sides.party_id, count(*), avg(is_fraud::INTEGER),
    (avg(is_fraud::INTEGER) + avg(exposure)) / 2
  FROM sides JOIN scores ON scores.party_type = partner_type AND scores.party_id = partner_id
  WHERE step < 10
  GROUP BY step, sides.party_type, sides.party_id
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
