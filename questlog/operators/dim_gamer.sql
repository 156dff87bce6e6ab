-- uses: clean_events
SELECT DISTINCT user_id, name, country FROM clean_events
