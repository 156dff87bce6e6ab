-- uses: players, user_inactive_days
WITH lifetimes AS (
    SELECT p.marketing_campaign AS campaign, datediff('day', p.reg_date, i.last_logout_date) AS lasted,
           i.inactive_days >= 14 AS over
    FROM players p JOIN user_inactive_days i USING (user_id) WHERE i.last_logout_date IS NOT NULL
), days AS (
    SELECT campaign, unnest(range(max(lasted) + 1)) AS day FROM lifetimes GROUP BY campaign
), daily AS (
    SELECT d.campaign, d.day, count(*) AS at_risk, count(*) FILTER (WHERE l.over AND l.lasted = d.day) AS ended
    FROM days d JOIN lifetimes l ON l.campaign IS NOT DISTINCT FROM d.campaign AND l.lasted >= d.day
    GROUP BY d.campaign, d.day
)
SELECT campaign, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(ended AS BIGINT) AS ended,
       product(1 - ended / at_risk) OVER (PARTITION BY campaign ORDER BY day) AS survival
FROM daily
