-- uses: clean_events
WITH rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
), ev AS (
    SELECT date, count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE event_type = 'registration') AS new_users,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'transaction') AS buyers,
           count(*) FILTER (WHERE event_type = 'logout') AS sessions
    FROM clean_events GROUP BY date
), rev AS (
    SELECT t.date, sum(CASE WHEN t.transaction_currency = 'USD' THEN CAST(t.transaction_amount AS DECIMAL(12, 2))
                           ELSE CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate END) AS revenue
    FROM clean_events t LEFT JOIN rates r ON r.currency = t.transaction_currency
    WHERE t.event_type = 'transaction' GROUP BY t.date
)
SELECT ev.date, CAST(dau AS BIGINT) AS dau, CAST(new_users AS BIGINT) AS new_users, CAST(buyers AS BIGINT) AS buyers,
       CAST(coalesce(rev.revenue, 0) AS DOUBLE) AS revenue_usd, CAST(sessions AS BIGINT) AS sessions,
       CAST(coalesce(rev.revenue, 0) AS DOUBLE) / dau AS arpdau
FROM ev LEFT JOIN rev USING (date)
