SELECT s.seq, s.truck_id, s.city, p.seq AS position_seq, s.ts_ms - p.ts_ms AS age_ms,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(p.latitude - c.latitude) / 2) ** 2
           + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(p.longitude - c.longitude) / 2) ** 2
       ))) AS distance_km,
       distance_km > 15 AS mismatch
FROM statuses s
JOIN centres c ON s.city = c.city
ASOF JOIN (SELECT * FROM positions QUALIFY seq = max(seq) OVER (PARTITION BY truck_id, ts_ms)) p
    ON s.truck_id = p.truck_id AND s.ts_ms >= p.ts_ms
WHERE age_ms <= 30000
