-- uses: clean_events
WITH rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
)
SELECT t.country, t.date,
       CAST(coalesce(sum(CASE WHEN t.transaction_currency = 'USD' THEN CAST(t.transaction_amount AS DECIMAL(12, 2))
                              ELSE CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate END), 0) AS DOUBLE) AS total_revenue_usd,
       CAST(count(*) AS BIGINT) AS transactions
FROM clean_events t LEFT JOIN rates r ON r.currency = t.transaction_currency
WHERE t.event_type = 'transaction' GROUP BY t.country, t.date
