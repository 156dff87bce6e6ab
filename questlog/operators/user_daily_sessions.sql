-- uses: session_durations
SELECT user_id, date, CAST(count(*) AS BIGINT) AS session_num, CAST(sum(seconds) AS BIGINT) AS time_spent
FROM session_durations GROUP BY user_id, date
