-- uses: clean_events
SELECT ingest_seq, user_id, date, CAST(coalesce(gap, 0) AS BIGINT) AS seconds
FROM (
    SELECT ingest_seq, user_id, date, event_type,
           event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq) AS gap
    FROM clean_events WHERE event_type IN ('login', 'logout')
) WHERE event_type = 'logout'
