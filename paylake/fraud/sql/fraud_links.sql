-- The pairs of customer and merchant with a fraud between them.
-- uses: payments
SELECT customer_id, merchant_id, count(*) AS frauds, sum(cents) AS cents
FROM payments
WHERE is_fraud
GROUP BY customer_id, merchant_id
