WITH points AS (
    SELECT DISTINCT topic, floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms FROM log_records WHERE ts_ms IS NOT NULL
), starts AS (
    SELECT topic, log_partition, minute_ms, min(log_offset) FILTER (ts_ms >= minute_ms) AS start_offset
    FROM log_records
    JOIN points USING (topic)
    GROUP BY topic, log_partition, minute_ms
)
SELECT topic, log_partition, minute_ms, start_offset, count(*) FILTER (log_offset >= start_offset) AS records_to_read,
       count(*) FILTER (log_offset >= start_offset AND ts_ms < minute_ms) AS older_records
FROM starts
JOIN log_records USING (topic, log_partition)
GROUP BY topic, log_partition, minute_ms, start_offset
