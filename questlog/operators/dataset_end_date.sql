-- uses: clean_events
SELECT max(date) AS end_date FROM clean_events
