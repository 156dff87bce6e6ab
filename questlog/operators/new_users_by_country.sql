-- uses: players
SELECT country, reg_date AS date, CAST(count(*) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE marketing_campaign IS NOT NULL AND marketing_campaign <> '') AS BIGINT) AS from_campaign
FROM players GROUP BY country, reg_date
