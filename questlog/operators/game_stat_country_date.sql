-- uses: game_level_stat
SELECT * FROM game_level_stat WHERE country = 'DE' AND date = DATE '2025-04-01'
