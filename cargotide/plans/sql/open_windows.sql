SELECT side, city, window_start_ms, count(*) AS pending, max(ts_ms) AS ts_ms,
       window_start_ms + 10010 - (SELECT max(ts_ms) FROM kept_events k WHERE k.side = e.side) AS closes_in_ms
FROM clocked_events e
WHERE NOT is_closed
GROUP BY side, city, window_start_ms
