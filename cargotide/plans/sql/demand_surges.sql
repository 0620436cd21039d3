SELECT city, minute_ms, tasks, sum(tasks) OVER recent / 5 AS baseline, tasks / baseline AS ratio
FROM (SELECT city, minute_ms, count(*) AS tasks FROM kept_events WHERE side = 'demand' GROUP BY ALL)
WINDOW recent AS (PARTITION BY city ORDER BY minute_ms ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND tasks >= 10 AND 5 * tasks >= 2 * sum(tasks) OVER recent
