-- uses: clean_events
WITH rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
)
SELECT t.ingest_seq, t.user_id, t.country, t.date,
       t.transaction_amount AS amount, t.transaction_currency AS currency,
       CASE WHEN t.transaction_currency = 'USD' THEN t.transaction_amount
            ELSE CAST(CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate AS DOUBLE) END AS amount_usd
FROM clean_events t LEFT JOIN rates r ON r.currency = t.transaction_currency
WHERE t.event_type = 'transaction'
