WITH d AS (
    SELECT DATE '1970-01-01' + CAST(floor(event_timestamp / 86400) AS INTEGER) AS date,
           epoch_us(received_at) / 1000000.0 - event_timestamp AS delay
    FROM game_events WHERE event_timestamp IS NOT NULL
)
SELECT date,
       CASE WHEN delay < 0 THEN 'negative' WHEN delay < 60 THEN 'under_1m' WHEN delay < 3600 THEN '1m_1h'
            WHEN delay < 86400 THEN '1h_1d' WHEN delay < 259200 THEN '1d_3d' ELSE 'over_3d' END AS band,
       CAST(count(*) AS BIGINT) AS rows
FROM d GROUP BY ALL
