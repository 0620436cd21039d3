SELECT topic, log_partition, lag(log_offset) OVER offsets + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - first_missing AS missing, lag(ts_ms) OVER offsets AS before_ts_ms, ts_ms AS after_ts_ms
FROM log_records
WINDOW offsets AS (PARTITION BY topic, log_partition ORDER BY log_offset)
QUALIFY missing > 0
