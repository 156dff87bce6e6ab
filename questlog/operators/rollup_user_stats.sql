-- uses: user_level_stat, dim_gamer
SELECT u.user_id, g.name, g.country,
       CAST(sum(u.number_of_logins) AS BIGINT) AS number_of_logins,
       CAST(sum(u.session_num) AS BIGINT) AS session_num,
       CAST(sum(u.time_spent) AS BIGINT) AS time_spent,
       max(u.inactive_days) AS inactive_days
FROM user_level_stat u LEFT JOIN dim_gamer g USING (user_id)
GROUP BY u.user_id, g.name, g.country
