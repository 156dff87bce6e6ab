-- uses: daily_kpis
WITH w AS (
    SELECT k.date, k.dau, count(p.dau) AS n, avg(p.dau) AS baseline, stddev_pop(p.dau) AS sd
    FROM daily_kpis k JOIN daily_kpis p ON p.date BETWEEN k.date - INTERVAL 7 DAY AND k.date - INTERVAL 1 DAY
    GROUP BY k.date, k.dau
)
SELECT date, dau, baseline, sd,
       CASE WHEN sd <> 0 THEN (dau - baseline) / sd END AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (dau - baseline) / sd END) > 3, false) AS anomaly
FROM w WHERE n = 7
