-- uses: clean_events
SELECT DISTINCT date AS day FROM clean_events
