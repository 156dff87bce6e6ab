-- uses: parse_event_log_lines
SELECT min(record_offset) AS record_offset, event_type, event_timestamp, user_id, CAST(count(*) AS BIGINT) AS copies
FROM parse_event_log_lines GROUP BY event_type, event_timestamp, user_id
