WITH kept AS (
    SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start_ms
    FROM (
        SELECT 'trucks_status' AS topic, log_partition, log_offset, ts_ms, city
        FROM decoded_statuses WHERE verdict = 'ok' AND available
        UNION ALL
        SELECT 'logistic_tasks', log_partition, log_offset, ts_ms, city FROM decoded_tasks
    )
    QUALIFY max(ts_ms) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) < window_start_ms + 10010
), slowest AS (
    SELECT topic, CASE WHEN count(clock_ms) = count(*) THEN min(clock_ms) END AS clock_ms
    FROM (
        SELECT topic, log_partition, max(ts_ms) AS clock_ms
        FROM (SELECT DISTINCT topic, log_partition FROM topic_log) LEFT JOIN kept USING (topic, log_partition)
        GROUP BY ALL
    )
    GROUP BY topic
), counts AS (
    SELECT topic, city, window_start_ms, count(*) AS messages, max(ts_ms) AS ts_ms
    FROM kept JOIN slowest USING (topic)
    WHERE clock_ms >= window_start_ms + 10010
    GROUP BY ALL
)
SELECT s.city, sum(least(s.messages, d.messages))::BIGINT AS number_of_tasks
FROM counts s
JOIN counts d ON s.city = d.city AND d.ts_ms BETWEEN s.ts_ms - 5000 AND s.ts_ms + 5000
WHERE s.topic = 'trucks_status' AND d.topic = 'logistic_tasks'
GROUP BY s.city
