SELECT min(ingest_seq) AS ingest_seq, event_type, event_timestamp, event_data.user_id AS user_id,
       count(*) AS copies
FROM game_events
WHERE event_data.user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY event_type, event_timestamp, event_data.user_id
