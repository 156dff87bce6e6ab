-- uses: combined_event_log as game_events, session_durations
SELECT * FROM session_durations WHERE ingest_seq IN (SELECT record_offset FROM event_log_lines)
