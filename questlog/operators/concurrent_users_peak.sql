-- uses: user_sessions
WITH s AS (SELECT start_ts, end_ts FROM user_sessions WHERE start_ts IS NOT NULL AND end_ts > start_ts),
days AS (
    SELECT range AS day FROM range((SELECT min(floor(start_ts / 86400))::BIGINT FROM s),
                                   (SELECT max(floor(end_ts / 86400))::BIGINT FROM s) + 1)
), points AS (
    SELECT DISTINCT t FROM (SELECT start_ts AS t FROM s UNION ALL SELECT end_ts FROM s UNION ALL SELECT day * 86400 FROM days)
), counted AS (
    SELECT p.t, floor(p.t / 86400)::BIGINT AS day, count(s.start_ts) AS open
    FROM points p LEFT JOIN s ON s.start_ts <= p.t AND p.t < s.end_ts GROUP BY p.t
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS date, CAST(max(open) AS BIGINT) AS peak_sessions,
       CAST(arg_min(t, (-open, t)) AS BIGINT) AS peak_at
FROM counted GROUP BY day HAVING max(open) > 0
