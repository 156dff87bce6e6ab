-- uses: first_registration
WITH deduped AS (
    SELECT * FROM game_events
    WHERE event_data.user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_type, event_timestamp, event_data.user_id ORDER BY ingest_seq) = 1
), regs AS (
    SELECT event_data.user_id AS user_id, event_data.country AS country, event_data.device_os AS device_os
    FROM deduped WHERE event_type = 'registration'
)
SELECT r.user_id, CAST(count(*) AS BIGINT) AS registrations,
       coalesce(list_sort(list(DISTINCT r.country) FILTER (WHERE r.country IS NOT NULL)), []) AS countries,
       coalesce(list_sort(list(DISTINCT r.device_os) FILTER (WHERE r.device_os IS NOT NULL)), []) AS platforms,
       any_value(f.ingest_seq) AS kept_seq
FROM regs r LEFT JOIN first_registration f USING (user_id)
GROUP BY r.user_id HAVING count(*) >= 2
