-- uses: registered_events
SELECT user_id, CAST(count(*) AS BIGINT) AS events, min(date) AS first_date, max(date) AS last_date
FROM registered_events WHERE reg_seq IS NULL GROUP BY user_id
