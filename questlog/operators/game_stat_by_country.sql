-- uses: game_level_stat
SELECT country,
       CAST(sum(number_of_logins) AS BIGINT) AS number_of_logins,
       CAST(sum(active_users) AS BIGINT) AS active_users,
       sum(total_revenue_usd) AS total_revenue_usd,
       CAST(sum(paid_users) AS BIGINT) AS paid_users,
       sum(session_sum) / NULLIF(sum(session_users_count), 0) AS avg_session_num,
       sum(time_spent_sum) / NULLIF(sum(time_spent_users_count), 0) AS avg_time_spent
FROM game_level_stat WHERE country = 'DE' GROUP BY country
