-- uses: game_level_stat, game_level_stat_as_coded
WITH a AS (
    UNPIVOT (SELECT country, date, COLUMNS(* EXCLUDE (country, date))::DOUBLE FROM game_level_stat_as_coded)
    ON COLUMNS(* EXCLUDE (country, date)) INTO NAME metric VALUE as_coded
), c AS (
    UNPIVOT (SELECT country, date, COLUMNS(* EXCLUDE (country, date))::DOUBLE FROM game_level_stat)
    ON COLUMNS(* EXCLUDE (country, date)) INTO NAME metric VALUE corrected
)
SELECT country, date, metric, as_coded, corrected, coalesce(corrected, 0) - coalesce(as_coded, 0) AS difference
FROM a FULL JOIN c USING (country, date, metric)
WHERE as_coded IS DISTINCT FROM corrected AND abs(coalesce(corrected, 1e18) - coalesce(as_coded, -1e18)) > 1e-9
