-- uses: clean_events
SELECT country, date, CAST(count(*) AS BIGINT) AS paid_users
FROM clean_events
WHERE event_type = 'registration' AND marketing_campaign IS NOT NULL AND marketing_campaign <> ''
GROUP BY country, date
