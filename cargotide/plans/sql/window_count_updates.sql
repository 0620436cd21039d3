SELECT seq, city, window_start_ms, count(*) OVER so_far AS fleet_size, country, max(ts_ms) OVER so_far AS ts_ms,
       is_closed AND lead(seq) OVER so_far IS NULL AS is_final
FROM clocked_events
WHERE side = 'supply' AND NOT is_late
WINDOW so_far AS (PARTITION BY city, window_start_ms ORDER BY seq)
