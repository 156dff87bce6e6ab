WITH deduped AS (
    SELECT * FROM game_events
    WHERE event_data.user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_type, event_timestamp, event_data.user_id ORDER BY ingest_seq) = 1
), regs AS (
    SELECT event_data.user_id AS user_id, ingest_seq,
           DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS reg_date,
           event_data.country AS country, event_data.name AS name, event_data.device_os AS device_os,
           event_data.marketing_campaign AS marketing_campaign
    FROM deduped
    WHERE event_type = 'registration' AND coalesce(event_data.device_os IN ('Web', 'iOS', 'Android'), false)
)
SELECT user_id, ingest_seq, reg_date, country, name, device_os, marketing_campaign,
       count(*) OVER (PARTITION BY user_id) AS registrations
FROM regs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reg_date, ingest_seq) = 1
