-- uses: user_inactive_days, dim_gamer
SELECT u.user_id, g.country, u.last_logout_date, u.inactive_days
FROM user_inactive_days u LEFT JOIN dim_gamer g USING (user_id) WHERE u.inactive_days >= 14
