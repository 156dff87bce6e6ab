-- uses: parse_event_log_lines
SELECT * FROM parse_event_log_lines
