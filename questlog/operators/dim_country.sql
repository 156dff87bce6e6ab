-- uses: clean_events
SELECT DISTINCT country AS name FROM clean_events
