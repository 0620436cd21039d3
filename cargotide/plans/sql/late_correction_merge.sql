SELECT city, window_start_ms, count(*) FILTER (NOT is_late) AS published_fleet, count(*) AS required_fleet,
       max(ts_ms) AS ts_ms,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
            ELSE 'unchanged' END AS correction
FROM clocked_events
WHERE side = 'demand' AND is_closed
GROUP BY city, window_start_ms
