-- uses: clean_events
WITH reg AS (
    SELECT user_id, marketing_campaign AS campaign, event_timestamp AS ts, ingest_seq AS seq
    FROM clean_events WHERE event_type = 'registration'
), entered AS (
    SELECT r.user_id, min((c.event_timestamp, c.ingest_seq)) AS at
    FROM reg r JOIN clean_events c USING (user_id)
    WHERE c.event_type = 'login' AND (c.event_timestamp, c.ingest_seq) > (r.ts, r.seq)
    GROUP BY r.user_id
), bought AS (
    SELECT e.user_id, min(c.event_timestamp) AS ts
    FROM entered e JOIN clean_events c USING (user_id)
    WHERE c.event_type = 'transaction' AND (c.event_timestamp, c.ingest_seq) > e.at
    GROUP BY e.user_id
), steps AS (
    SELECT campaign, 1 AS step, 0 AS seconds FROM reg
    UNION ALL
    SELECT campaign, 2, e.at[1] - r.ts FROM reg r LEFT JOIN entered e USING (user_id)
    UNION ALL
    SELECT campaign, 3, b.ts - r.ts FROM reg r LEFT JOIN bought b USING (user_id)
), in_time AS (
    SELECT campaign, step, CASE WHEN seconds <= 7 * 86400 THEN seconds END AS seconds FROM steps
)
SELECT campaign, CAST(step AS INTEGER) AS step, CAST(count(seconds) AS BIGINT) AS players,
       count(seconds) / count(*) AS share, CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds
FROM in_time GROUP BY campaign, step
