SELECT truck_id, seq, ts_ms, available, mileage, city, country,
       min(ts_ms) OVER (PARTITION BY truck_id) AS first_seen_ms, count(*) OVER (PARTITION BY truck_id) AS reports
FROM statuses
WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ts_ms DESC, seq DESC) = 1
