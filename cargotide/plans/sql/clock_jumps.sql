WITH supply AS (
    SELECT *, clock_ms - lag(clock_ms) OVER (ORDER BY seq) AS jump_ms
    FROM clocked_events
    WHERE side = 'supply'
)
SELECT seq, message_id AS truck_id, city, ts_ms, jump_ms,
       (SELECT count(*) FROM supply l WHERE l.is_late AND l.clock_ms = s.clock_ms) AS late_rows
FROM supply s
WHERE jump_ms > 5000
