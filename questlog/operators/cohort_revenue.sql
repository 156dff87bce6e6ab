-- uses: clean_events, players
WITH rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
), cohorts AS (SELECT reg_date AS cohort_date, count(*) AS cohort_size FROM players GROUP BY reg_date),
offsets AS (SELECT range::INTEGER AS day_offset FROM range(0, 29)),
spend AS (
    SELECT p.reg_date AS cohort_date, datediff('day', p.reg_date, t.date) AS day_offset,
           sum(CASE WHEN t.transaction_currency = 'USD' THEN CAST(t.transaction_amount AS DECIMAL(12, 2))
                    ELSE CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate END) AS revenue
    FROM clean_events t JOIN players p USING (user_id) LEFT JOIN rates r ON r.currency = t.transaction_currency
    WHERE t.event_type = 'transaction' GROUP BY ALL
), grid AS (
    SELECT c.cohort_date, o.day_offset, c.cohort_size, CAST(coalesce(s.revenue, 0) AS DOUBLE) AS revenue_usd
    FROM cohorts c CROSS JOIN offsets o
    LEFT JOIN spend s ON s.cohort_date = c.cohort_date AND s.day_offset = o.day_offset
    WHERE c.cohort_date + o.day_offset <= (SELECT max(date) FROM clean_events)
)
SELECT cohort_date, day_offset, CAST(cohort_size AS BIGINT) AS cohort_size, revenue_usd,
       sum(revenue_usd) OVER w AS cumulative_revenue_usd,
       sum(revenue_usd) OVER w / cohort_size AS cumulative_arpu
FROM grid WINDOW w AS (PARTITION BY cohort_date ORDER BY day_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
