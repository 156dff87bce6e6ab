-- uses: clean_events
WITH act AS (SELECT DISTINCT user_id, date FROM clean_events),
days AS (SELECT DISTINCT date FROM act),
counts AS (
    SELECT d.date,
           count(DISTINCT a.user_id) FILTER (WHERE a.date = d.date) AS dau,
           count(DISTINCT a.user_id) FILTER (WHERE a.date > d.date - INTERVAL 7 DAY) AS wau,
           count(DISTINCT a.user_id) AS mau
    FROM days d JOIN act a ON a.date BETWEEN d.date - INTERVAL 29 DAY AND d.date
    GROUP BY d.date
)
SELECT date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       dau / mau AS stickiness
FROM counts
