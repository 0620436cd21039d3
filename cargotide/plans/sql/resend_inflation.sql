SELECT side, city, count(*) AS messages, count(*) FILTER (is_resend) AS resends,
       count(DISTINCT window_start_ms) FILTER (is_resend) AS inflated_windows, resends / messages AS resend_share
FROM (
    SELECT *, message_id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY side, city, ts_ms, message_id) AS is_resend
    FROM kept_events
)
GROUP BY side, city
