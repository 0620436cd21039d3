SELECT d.seq, d.city, d.ts_ms, required_fleet, s.seq AS supply_seq, fleet_size, d.ts_ms - s.ts_ms AS age_ms,
       CASE WHEN s.seq IS NOT NULL THEN least(required_fleet, fleet_size) END AS servable
FROM demand_messages d
ASOF LEFT JOIN (SELECT * FROM supply_messages QUALIFY seq = max(seq) OVER (PARTITION BY city, ts_ms)) s
    ON d.city = s.city AND d.ts_ms >= s.ts_ms
