-- uses: clean_events, user_level_stat
WITH ev AS (
    SELECT country, date,
           count(*) FILTER (WHERE event_type = 'login') AS number_of_logins,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'login') AS active_users,
           count(*) FILTER (WHERE event_type = 'registration' AND marketing_campaign IS NOT NULL
                              AND marketing_campaign <> '') AS paid_users
    FROM clean_events GROUP BY country, date
), rates AS (
    SELECT currency, TRY_CAST(rate_to_usd AS DECIMAL(18, 8)) AS rate FROM exchange_rates
), rev AS (
    SELECT t.country, t.date,
           sum(CASE WHEN t.transaction_currency = 'USD' THEN CAST(t.transaction_amount AS DECIMAL(12, 2))
                    ELSE CAST(t.transaction_amount AS DECIMAL(12, 2)) * r.rate END) AS revenue
    FROM clean_events t LEFT JOIN rates r ON r.currency = t.transaction_currency
    WHERE t.event_type = 'transaction' GROUP BY t.country, t.date
), players AS (
    SELECT DISTINCT user_id, country FROM clean_events
), ses AS (
    SELECT p.country, u.date,
           sum(u.session_num) FILTER (WHERE u.session_num > 0) AS session_sum,
           count(*) FILTER (WHERE u.session_num > 0) AS session_users_count,
           sum(u.time_spent) FILTER (WHERE u.time_spent > 0) AS time_spent_sum,
           count(*) FILTER (WHERE u.time_spent > 0) AS time_spent_users_count
    FROM user_level_stat u JOIN players p USING (user_id) GROUP BY p.country, u.date
)
SELECT ev.country, ev.date,
       CAST(ev.number_of_logins AS BIGINT) AS number_of_logins,
       CAST(ev.active_users AS BIGINT) AS active_users,
       CAST(coalesce(rev.revenue, 0) AS DOUBLE) AS total_revenue_usd,
       CAST(ev.paid_users AS BIGINT) AS paid_users,
       coalesce(round_even(ses.session_sum / NULLIF(ses.session_users_count, 0) * 1000, 0) / 1000, 0) AS avg_session_num,
       CAST(coalesce(ses.session_sum, 0) AS BIGINT) AS session_sum,
       CAST(coalesce(ses.session_users_count, 0) AS BIGINT) AS session_users_count,
       coalesce(round_even(ses.time_spent_sum / NULLIF(ses.time_spent_users_count, 0) * 1000, 0) / 1000, 0) AS avg_time_spent,
       CAST(coalesce(ses.time_spent_sum, 0) AS BIGINT) AS time_spent_sum,
       CAST(coalesce(ses.time_spent_users_count, 0) AS BIGINT) AS time_spent_users_count
FROM ev LEFT JOIN rev USING (country, date) LEFT JOIN ses USING (country, date)
