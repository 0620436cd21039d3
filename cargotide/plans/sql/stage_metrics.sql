WITH intake AS (
    SELECT 'supply' AS side, count(*) AS consumed,
           count(*) FILTER (ts_ms IS NULL OR city IS NULL OR available IS NULL) AS rejected,
           count(*) FILTER (ts_ms IS NOT NULL AND city IS NOT NULL AND NOT available) AS filtered
    FROM statuses
    UNION ALL
    SELECT 'demand', count(*), count(*) FILTER (ts_ms IS NULL OR city IS NULL), 0 FROM tasks
)
SELECT side, consumed, rejected, filtered, count(*) FILTER (is_late) AS late,
       count(*) FILTER (NOT is_closed) AS still_open, count(*) FILTER (is_closed AND NOT is_late) AS counted,
       count(DISTINCT (city, window_start_ms)) FILTER (is_closed AND NOT is_late) AS results
FROM intake
LEFT JOIN clocked_events USING (side)
GROUP BY ALL
