WITH on_time AS (
    SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start_ms
    FROM (
        SELECT 'supply' AS side, log_partition, log_offset, ts_ms, city
        FROM decoded_statuses WHERE verdict = 'ok' AND available
        UNION ALL
        SELECT 'demand', log_partition, log_offset, ts_ms, city FROM decoded_tasks
    )
    QUALIFY max(ts_ms) OVER (PARTITION BY side, log_partition ORDER BY log_offset) < window_start_ms + 10010
), counts AS (
    SELECT side, city, window_start_ms, count(*) AS messages, max(ts_ms) AS ts_ms FROM on_time GROUP BY ALL
)
SELECT s.city, sum(least(s.messages, d.messages))::BIGINT AS number_of_tasks
FROM counts s
JOIN counts d ON s.city = d.city AND d.ts_ms BETWEEN s.ts_ms - 5000 AND s.ts_ms + 5000
WHERE s.side = 'supply' AND d.side = 'demand'
GROUP BY s.city
