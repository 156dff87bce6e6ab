SELECT ingest_seq,
       CASE WHEN event_data IS NULL OR event_data.user_id IS NULL THEN 'missing_user_id'
            WHEN event_type IS NULL THEN 'missing_event_type'
            ELSE 'missing_event_timestamp' END AS reason
FROM game_events
WHERE event_data IS NULL OR event_data.user_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL
