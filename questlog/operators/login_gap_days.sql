-- uses: clean_events
WITH login_days AS (SELECT DISTINCT user_id, date FROM clean_events WHERE event_type = 'login')
SELECT user_id, date,
       CAST(coalesce(datediff('day', lag(date) OVER (PARTITION BY user_id ORDER BY date), date), 0) AS BIGINT) AS gap_days
FROM login_days
