-- uses: game_level_stat
SELECT country, date, avg_session_num, session_sum, session_users_count, avg_time_spent,
       time_spent_sum, time_spent_users_count
FROM game_level_stat WHERE session_users_count > 0 OR time_spent_users_count > 0
