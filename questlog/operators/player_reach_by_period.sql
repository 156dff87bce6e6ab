-- uses: clean_events
WITH days AS (SELECT DISTINCT date FROM clean_events),
countries AS (SELECT DISTINCT country FROM clean_events UNION ALL SELECT NULL),
logins AS (SELECT DISTINCT user_id, country, date FROM clean_events WHERE event_type = 'login'),
periods AS (SELECT a.date AS first_date, b.date AS last_date FROM days a JOIN days b ON a.date <= b.date),
reached AS (
    SELECT l.country, p.first_date, p.last_date, count(DISTINCT l.user_id) AS n
    FROM periods p JOIN logins l ON l.date BETWEEN p.first_date AND p.last_date
    GROUP BY GROUPING SETS ((l.country, p.first_date, p.last_date), (p.first_date, p.last_date))
)
SELECT c.country, p.first_date, p.last_date, CAST(coalesce(r.n, 0) AS DOUBLE) AS active_users
FROM countries c CROSS JOIN periods p LEFT JOIN reached r
  ON r.country IS NOT DISTINCT FROM c.country AND r.first_date = p.first_date AND r.last_date = p.last_date
