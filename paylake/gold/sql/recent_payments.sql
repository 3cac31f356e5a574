-- The payments of the default lookback.
-- uses: payments
FROM payments WHERE DATE '2025-06-30' - paid_on BETWEEN 0 AND 90
