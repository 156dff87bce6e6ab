-- uses: clean_events
SELECT CAST(isodow(date) AS INTEGER) AS weekday,
       CAST(floor((event_timestamp - floor(event_timestamp / 86400) * 86400) / 3600) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS logins, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM clean_events WHERE event_type = 'login' GROUP BY ALL
