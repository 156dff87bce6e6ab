-- uses: parse_event_log_lines
SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date, event_type,
       CAST(count(DISTINCT (event_type, event_timestamp, user_id)) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM parse_event_log_lines GROUP BY ALL
