-- The accepted currencies and their fixed AUD rates.
FROM (
  VALUES ('USD', 1.53), ('EUR', 1.65), ('GBP', 1.90), ('JPY', 0.013), ('CAD', 1.12), ('AUD', 1.00)
) AS rates (known_currency, rate)
