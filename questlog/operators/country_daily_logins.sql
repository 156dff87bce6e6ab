-- uses: clean_events
SELECT country, date, CAST(count(*) AS BIGINT) AS number_of_logins,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM clean_events WHERE event_type = 'login' GROUP BY country, date
