SELECT side, city, count(*) AS messages, count(*) FILTER (is_late) AS late_shared,
       count(*) FILTER (own_clock_ms >= window_start_ms + 10010) AS late_own
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY side, city ORDER BY seq) AS own_clock_ms FROM clocked_events)
GROUP BY side, city
