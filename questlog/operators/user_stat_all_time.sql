-- uses: rollup_user_stats
SELECT * FROM rollup_user_stats WHERE user_id = '5e1f0c2a-9b7d-4c3e-8a41-0d6b2f7c9e13'
