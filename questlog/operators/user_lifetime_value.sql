-- uses: clean_events, transactions_usd
WITH rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
), tx AS (
    SELECT t.user_id,
           sum(CASE WHEN t.transaction_currency = 'USD' THEN CAST(t.transaction_amount AS DECIMAL(12, 2))
                    ELSE CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate END) AS revenue,
           count(*) AS purchases
    FROM clean_events t LEFT JOIN rates r ON r.currency = t.transaction_currency
    WHERE t.event_type = 'transaction' GROUP BY t.user_id
), act AS (
    SELECT user_id, any_value(country) AS country, count(DISTINCT date) AS active_days,
           min(date) AS first_date, max(date) AS last_date
    FROM clean_events GROUP BY user_id
)
SELECT a.user_id, a.country, CAST(coalesce(tx.revenue, 0) AS DOUBLE) AS revenue_usd,
       CAST(coalesce(tx.purchases, 0) AS BIGINT) AS purchases, CAST(a.active_days AS BIGINT) AS active_days,
       a.first_date, a.last_date
FROM act a LEFT JOIN tx USING (user_id)
