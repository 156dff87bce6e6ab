-- uses: user_level_stat, dim_gamer
SELECT u.user_id, g.name, g.country, u.date, u.number_of_logins, u.session_num, u.time_spent, u.last_login
FROM user_level_stat u LEFT JOIN dim_gamer g USING (user_id)
WHERE u.user_id = '5e1f0c2a-9b7d-4c3e-8a41-0d6b2f7c9e13' AND u.date = DATE '2025-04-01'
