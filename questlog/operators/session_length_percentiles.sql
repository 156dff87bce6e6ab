-- uses: user_sessions, dim_gamer
WITH s AS (
    SELECT g.country, u.seconds,
           row_number() OVER (PARTITION BY g.country ORDER BY u.seconds) AS pos,
           count(*) OVER (PARTITION BY g.country) AS n
    FROM user_sessions u LEFT JOIN dim_gamer g USING (user_id) WHERE u.start_ts IS NOT NULL
)
SELECT country, CAST(any_value(n) AS BIGINT) AS sessions,
       CAST(min(seconds) FILTER (WHERE pos >= ceil(n * 0.5)) AS BIGINT) AS p50,
       CAST(min(seconds) FILTER (WHERE pos >= ceil(n * 0.9)) AS BIGINT) AS p90,
       CAST(min(seconds) FILTER (WHERE pos >= ceil(n * 99 / 100.0)) AS BIGINT) AS p99
FROM s GROUP BY country
