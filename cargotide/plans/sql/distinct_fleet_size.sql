SELECT city, window_start_ms, count(*) AS messages, count(DISTINCT truck_id) AS trucks,
       count(truck_id) FILTER (is_last) AS still_available
FROM (
    SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start_ms,
           row_number() OVER (PARTITION BY truck_id, window_start_ms ORDER BY ts_ms DESC, seq DESC) = 1 AS is_last
    FROM statuses
    WHERE ts_ms IS NOT NULL AND available IS NOT NULL AND city IS NOT NULL
)
WHERE available
GROUP BY city, window_start_ms
