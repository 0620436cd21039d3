SELECT d.seq, d.city, d.ts_ms,
       CASE WHEN s.ts_ms - d.ts_ms <= 300000 THEN s.seq END AS status_seq,
       CASE WHEN s.ts_ms - d.ts_ms <= 300000 THEN s.message_id END AS truck_id,
       CASE WHEN s.ts_ms - d.ts_ms <= 300000 THEN s.ts_ms - d.ts_ms END AS wait_ms
FROM (SELECT * FROM kept_events WHERE side = 'demand') d
ASOF LEFT JOIN (
    SELECT * FROM kept_events WHERE side = 'supply' QUALIFY seq = min(seq) OVER (PARTITION BY city, ts_ms)
) s ON d.city = s.city AND d.ts_ms <= s.ts_ms
