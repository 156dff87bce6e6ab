-- uses: combined_event_log as game_events, user_level_stat
SELECT * FROM user_level_stat
