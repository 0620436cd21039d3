WITH on_time AS (
    SELECT side, cities.country, window_start_ms, ts_ms, message_id
    FROM kept_events JOIN cities USING (city)
    WHERE message_id IS NOT NULL
    QUALIFY max(ts_ms) OVER (PARTITION BY side ORDER BY seq) < window_start_ms + 10010
        AND max(ts_ms) OVER (PARTITION BY side) >= window_start_ms + 10010
), counts AS (
    SELECT side, country, window_start_ms, count(DISTINCT message_id) AS ids, max(ts_ms) AS ts_ms
    FROM on_time
    GROUP BY ALL
)
SELECT s.country, count(*) AS pair_count, max(d.ids - s.ids) AS peak_shortage
FROM counts s
JOIN counts d ON s.country = d.country AND d.ts_ms BETWEEN s.ts_ms - 5000 AND s.ts_ms + 5000
WHERE s.side = 'supply' AND d.side = 'demand'
GROUP BY s.country
