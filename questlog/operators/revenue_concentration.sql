-- uses: user_lifetime_value
WITH b AS (
    SELECT revenue_usd, row_number() OVER (ORDER BY revenue_usd DESC) AS pos,
           count(*) OVER () AS n, sum(revenue_usd) OVER () AS total
    FROM user_lifetime_value WHERE revenue_usd > 0
)
SELECT CAST((SELECT count(*) FROM b) AS BIGINT) AS buyers,
       coalesce((SELECT sum(revenue_usd) FROM b), 0.0) AS total_revenue_usd,
       (SELECT sum(revenue_usd) FILTER (WHERE pos <= ceil(n * 0.01)) / any_value(total) FROM b) AS top1_share,
       (SELECT sum(revenue_usd) FILTER (WHERE pos <= ceil(n * 0.10)) / any_value(total) FROM b) AS top10_share
