-- uses: clean_events, players
WITH cohorts AS (SELECT reg_date AS cohort_date, count(*) AS cohort_size FROM players GROUP BY reg_date),
offsets AS (SELECT range::INTEGER AS day_offset FROM range(0, 29)),
active AS (
    SELECT p.reg_date AS cohort_date, datediff('day', p.reg_date, c.date) AS day_offset, count(DISTINCT c.user_id) AS retained
    FROM clean_events c JOIN players p USING (user_id) GROUP BY ALL
)
SELECT c.cohort_date, o.day_offset, CAST(c.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained, coalesce(a.retained, 0) / c.cohort_size AS rate
FROM cohorts c CROSS JOIN offsets o
LEFT JOIN active a ON a.cohort_date = c.cohort_date AND a.day_offset = o.day_offset
WHERE c.cohort_date + o.day_offset <= (SELECT max(date) FROM clean_events)
