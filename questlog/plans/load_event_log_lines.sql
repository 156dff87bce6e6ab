-- uses: combined_event_log
SELECT * FROM combined_event_log
