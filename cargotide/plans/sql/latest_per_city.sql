SELECT city, seq, fleet_size::BIGINT AS fleet_size, country, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       count(*) OVER (PARTITION BY city) AS updates
FROM supply_counts
WHERE city IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY city) AND fleet_size IS NOT NULL
