SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate_to_usd FROM exchange_rates
