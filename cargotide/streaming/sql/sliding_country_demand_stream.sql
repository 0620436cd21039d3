WITH known AS (
    SELECT e.ts_ms, e.window_start_ms, c.country, special_laws
    FROM kept_events e
    JOIN cities c USING (city)
    WHERE side = 'demand'
)
SELECT country, start_ms AS window_start_ms, count(*) AS tasks, count(*) FILTER (special_laws) AS special_law_tasks
FROM (SELECT *, window_start_ms - 10000 * unnest(range(6)) AS start_ms FROM known)
WHERE start_ms + 60010 <= (SELECT max(ts_ms) FROM known)
GROUP BY country, start_ms
