-- uses: clean_events_as_coded as clean_events, user_level_stat_as_coded as user_level_stat, game_level_stat
SELECT * FROM game_level_stat WHERE number_of_logins > 0
