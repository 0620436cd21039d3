WITH queues AS (
    SELECT side, city, window_start_ms, message_id,
           row_number() OVER (PARTITION BY side, city, window_start_ms ORDER BY min(ts_ms), message_id) AS queue_no
    FROM kept_events
    WHERE message_id IS NOT NULL
    GROUP BY side, city, window_start_ms, message_id
)
SELECT city, window_start_ms, d.message_id AS task_id, queue_no, s.message_id AS truck_id
FROM (SELECT * FROM queues WHERE side = 'demand') d
LEFT JOIN (SELECT * FROM queues WHERE side = 'supply') s USING (city, window_start_ms, queue_no)
