-- uses: clean_events
WITH active AS (
    SELECT DISTINCT user_id, date, country FROM clean_events
), gaps AS (
    SELECT *, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS last_active_date FROM active
)
SELECT user_id, date, country, last_active_date, CAST(date - last_active_date AS BIGINT) AS inactive_days
FROM gaps WHERE date - last_active_date >= 14
