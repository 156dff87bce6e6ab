-- uses: clean_events
SELECT user_id, date, any_value(name) AS name, any_value(country) AS country,
       CAST(count(*) FILTER (WHERE event_type = 'login') AS BIGINT) AS number_of_logins
FROM clean_events GROUP BY user_id, date
