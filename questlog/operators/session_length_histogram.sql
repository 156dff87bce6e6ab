-- uses: user_sessions, dim_gamer
WITH s AS (
    SELECT g.country, CASE WHEN seconds < 60 THEN 'under_1m' WHEN seconds < 600 THEN '1m_10m'
                           WHEN seconds < 3600 THEN '10m_60m' WHEN seconds <= 21600 THEN '1h_6h'
                           ELSE 'over_6h' END AS band
    FROM user_sessions u LEFT JOIN dim_gamer g USING (user_id) WHERE u.start_ts IS NOT NULL
), bands(band) AS (VALUES ('under_1m'), ('1m_10m'), ('10m_60m'), ('1h_6h'), ('over_6h'))
SELECT c.country, b.band, CAST((SELECT count(*) FROM s WHERE s.country = c.country AND s.band = b.band) AS BIGINT) AS sessions
FROM (SELECT DISTINCT country FROM s) c CROSS JOIN bands b
