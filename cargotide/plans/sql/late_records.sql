SELECT side, seq, message_id, city, ts_ms, window_start_ms, clock_ms,
       clock_ms - window_start_ms - 10010 AS missed_by_ms
FROM clocked_events
WHERE is_late
