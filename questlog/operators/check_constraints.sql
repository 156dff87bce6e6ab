-- uses: dim_gamer, dim_country, dim_time, user_level_stat, game_level_stat
SELECT 'gamer' AS table_name, 'duplicate_key' AS rule, user_id AS key_value, CAST(NULL AS VARCHAR) AS column_name
FROM dim_gamer GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'country', 'duplicate_key', name, NULL FROM dim_country GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'time', 'duplicate_key', CAST(day AS VARCHAR), NULL FROM dim_time GROUP BY day HAVING count(*) > 1
UNION ALL SELECT 'user_level_stat', 'duplicate_key', user_id || '|' || CAST(date AS VARCHAR), NULL
FROM user_level_stat GROUP BY user_id, date HAVING count(*) > 1
UNION ALL SELECT 'game_level_stat', 'duplicate_key', country || '|' || CAST(date AS VARCHAR), NULL
FROM game_level_stat GROUP BY country, date HAVING count(*) > 1
UNION ALL SELECT 'user_level_stat', 'null_value', user_id || '|' || CAST(date AS VARCHAR), 'number_of_logins'
FROM user_level_stat WHERE number_of_logins IS NULL
UNION ALL SELECT 'user_level_stat', 'null_value', user_id || '|' || CAST(date AS VARCHAR), 'session_num'
FROM user_level_stat WHERE session_num IS NULL
UNION ALL SELECT 'game_level_stat', 'null_value', country || '|' || CAST(date AS VARCHAR), 'session_sum'
FROM game_level_stat WHERE session_sum IS NULL
UNION ALL SELECT 'gamer', 'bad_length', user_id, 'country' FROM dim_gamer WHERE NOT coalesce(length(country) = 2, false)
UNION ALL SELECT 'country', 'bad_length', name, 'name' FROM dim_country WHERE NOT coalesce(length(name) = 2, false)
