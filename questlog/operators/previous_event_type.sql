-- uses: registered_events
SELECT ingest_seq, user_id, event_type,
    lag(event_type) OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq) AS prev_type,
    last_value(CASE WHEN event_type IN ('login', 'logout', 'registration') THEN event_type END IGNORE NULLS)
        OVER (PARTITION BY user_id ORDER BY event_timestamp, ingest_seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_boundary
FROM registered_events
