-- uses: combined_event_log as game_events, game_level_stat
SELECT * FROM game_level_stat
