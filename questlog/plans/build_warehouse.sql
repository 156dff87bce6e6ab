-- uses: dim_gamer, dim_country, dim_time, user_level_stat, game_level_stat
SELECT 'gamer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_gamer
UNION ALL SELECT 'country', count(*) FROM dim_country
UNION ALL SELECT 'time', count(*) FROM dim_time
UNION ALL SELECT 'user_level_stat', count(*) FROM user_level_stat
UNION ALL SELECT 'game_level_stat', count(*) FROM game_level_stat
