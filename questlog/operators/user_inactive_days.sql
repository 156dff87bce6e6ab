-- uses: clean_events
WITH per_user AS (
    SELECT user_id, max(date) FILTER (WHERE event_type = 'logout') AS last_logout_date
    FROM clean_events GROUP BY user_id
)
SELECT user_id, last_logout_date, (SELECT max(date) FROM clean_events) AS end_date,
       CAST(datediff('day', last_logout_date, (SELECT max(date) FROM clean_events)) AS BIGINT) AS inactive_days
FROM per_user
