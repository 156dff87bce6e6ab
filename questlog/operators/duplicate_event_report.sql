SELECT event_type, event_timestamp, event_data.user_id AS user_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT event_data) AS BIGINT) AS payload_versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM game_events
WHERE event_data.user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY event_type, event_timestamp, event_data.user_id
HAVING count(*) >= 2
