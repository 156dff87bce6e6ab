-- uses: dim_gamer, dim_country, dim_time, user_level_stat, game_level_stat
SELECT 'user_level_stat' AS fact_table, 'user_id' AS fk_column, u.user_id AS key_value,
       u.user_id || '|' || CAST(u.date AS VARCHAR) AS row_key
FROM user_level_stat u WHERE u.user_id NOT IN (SELECT user_id FROM dim_gamer)
UNION ALL SELECT 'user_level_stat', 'date', CAST(u.date AS VARCHAR), u.user_id || '|' || CAST(u.date AS VARCHAR)
FROM user_level_stat u WHERE u.date NOT IN (SELECT day FROM dim_time)
UNION ALL SELECT 'game_level_stat', 'country', g.country, g.country || '|' || CAST(g.date AS VARCHAR)
FROM game_level_stat g WHERE g.country NOT IN (SELECT name FROM dim_country)
UNION ALL SELECT 'game_level_stat', 'date', CAST(g.date AS VARCHAR), g.country || '|' || CAST(g.date AS VARCHAR)
FROM game_level_stat g WHERE g.date NOT IN (SELECT day FROM dim_time)
