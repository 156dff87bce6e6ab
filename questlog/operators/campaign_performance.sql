-- uses: players, user_lifetime_value, clean_events
WITH d7 AS (
    SELECT DISTINCT c.user_id FROM clean_events c JOIN players p USING (user_id)
    WHERE c.date = p.reg_date + INTERVAL 7 DAY
)
SELECT p.marketing_campaign AS campaign, CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE v.purchases > 0) AS BIGINT) AS buyers,
       CAST(coalesce(sum(v.revenue_usd), 0) AS DOUBLE) AS revenue_usd,
       CAST(count(d7.user_id) AS BIGINT) AS d7_retained
FROM players p LEFT JOIN user_lifetime_value v USING (user_id) LEFT JOIN d7 USING (user_id)
GROUP BY p.marketing_campaign
