WITH u AS (
    SELECT event_data.user_id AS user_id, count(*) AS rows FROM game_events
    WHERE event_data.user_id IS NOT NULL GROUP BY 1
)
SELECT user_id, CAST(rows AS BIGINT) AS rows, rows / (SELECT sum(rows) FROM u) AS share
FROM u WHERE rows > 0.01 * (SELECT sum(rows) FROM u)
