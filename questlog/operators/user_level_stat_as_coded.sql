-- uses: clean_events_as_coded as clean_events, user_level_stat
SELECT u.* FROM user_level_stat u
WHERE u.user_id IN (SELECT user_id FROM clean_events WHERE name IS NOT NULL)
