-- uses: user_lifetime_value
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, user_id) AS INTEGER) AS rank, user_id, country, revenue_usd
FROM user_lifetime_value WHERE revenue_usd > 0
QUALIFY rank <= 100
