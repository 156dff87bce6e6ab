-- uses: transactions_usd
SELECT date, currency, CAST(count(*) AS BIGINT) AS transactions, sum(amount) AS amount, sum(amount_usd) AS amount_usd
FROM transactions_usd GROUP BY date, currency
