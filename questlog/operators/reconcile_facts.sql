-- uses: user_level_stat, dim_gamer, game_level_stat
WITH u AS (
    SELECT g.country, s.date, CAST(sum(s.number_of_logins) AS BIGINT) AS user_logins,
           CAST(sum(s.session_num) AS BIGINT) AS user_sessions
    FROM user_level_stat s LEFT JOIN dim_gamer g USING (user_id) GROUP BY g.country, s.date
)
SELECT coalesce(u.country, g.country) AS country, coalesce(u.date, g.date) AS date,
       u.user_logins, g.number_of_logins AS game_logins, u.user_sessions, g.session_sum AS game_sessions
FROM u FULL JOIN game_level_stat g ON u.country = g.country AND u.date = g.date
WHERE coalesce(u.user_logins, 0) <> coalesce(g.number_of_logins, 0)
   OR coalesce(u.user_sessions, 0) <> coalesce(g.session_sum, 0)
