WITH reports AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) > 60000 AS is_start
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT truck_id, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, count(*) AS reports,
       count(*) FILTER (available) AS available_reports
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) AS session_no FROM reports)
GROUP BY truck_id, session_no
HAVING last_ms + 60000 <= (SELECT max(ts_ms) FROM reports)
