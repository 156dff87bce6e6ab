-- uses: clean_events
WITH bounds AS (
    SELECT user_id, date, event_type,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq) AS gap
    FROM clean_events WHERE event_type IN ('login', 'logout')
), secs AS (
    SELECT user_id, date, count(*) AS session_num, sum(coalesce(gap, 0)) AS time_spent
    FROM bounds WHERE event_type = 'logout' GROUP BY user_id, date
), days AS (
    SELECT user_id, date, count(*) FILTER (WHERE event_type = 'login') AS number_of_logins
    FROM clean_events GROUP BY user_id, date
), login_days AS (
    SELECT user_id, date, datediff('day', lag(date) OVER (PARTITION BY user_id ORDER BY date), date) AS gap
    FROM days WHERE number_of_logins > 0
), last_logout AS (
    SELECT user_id, max(date) AS d FROM clean_events WHERE event_type = 'logout' GROUP BY user_id
), end_date AS (
    SELECT max(date) AS e FROM clean_events
)
SELECT d.user_id, d.date,
       CAST(d.number_of_logins AS BIGINT) AS number_of_logins,
       CAST(coalesce(l.gap, 0) AS BIGINT) AS last_login,
       CAST(coalesce(s.session_num, 0) AS BIGINT) AS session_num,
       CAST(coalesce(s.time_spent, 0) AS BIGINT) AS time_spent,
       CAST(datediff('day', ll.d, e.e) AS DOUBLE) AS inactive_days
FROM days d
LEFT JOIN login_days l USING (user_id, date)
LEFT JOIN secs s USING (user_id, date)
LEFT JOIN last_logout ll USING (user_id)
CROSS JOIN end_date e
