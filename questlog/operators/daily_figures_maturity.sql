-- uses: clean_events, transactions_usd
WITH e AS (
    SELECT c.*, t.amount_usd, g.received_at::TIMESTAMP AS received
    FROM clean_events c JOIN game_events g USING (ingest_seq) LEFT JOIN transactions_usd t USING (ingest_seq)
), lags AS (SELECT unnest(range(0, 11))::INTEGER AS lag_days),
final AS (
    SELECT date, count(DISTINCT user_id) FILTER (WHERE event_type = 'login') AS users, coalesce(sum(amount_usd), 0) AS revenue
    FROM e GROUP BY date
), known AS (
    SELECT e.date, l.lag_days,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'login' AND received < e.date + (lag_days + 1) * INTERVAL 1 DAY) AS users,
           coalesce(sum(amount_usd) FILTER (WHERE received < e.date + (lag_days + 1) * INTERVAL 1 DAY), 0) AS revenue
    FROM e CROSS JOIN lags l GROUP BY e.date, l.lag_days
)
SELECT k.date, k.lag_days, CAST(k.users AS BIGINT) AS active_users, CAST(k.revenue AS DOUBLE) AS revenue_usd,
       k.users / nullif(f.users, 0)::DOUBLE AS active_share, k.revenue / nullif(f.revenue, 0)::DOUBLE AS revenue_share
FROM known k JOIN final f USING (date)
