-- uses: transactions_usd, players
SELECT p.device_os, t.date, coalesce(sum(t.amount_usd), 0.0) AS revenue_usd,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS buyers, CAST(count(*) AS BIGINT) AS transactions
FROM transactions_usd t JOIN players p USING (user_id) GROUP BY p.device_os, t.date
