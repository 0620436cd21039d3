SELECT supply_seq AS seq, city, supply_ts_ms AS ts_ms, fleet_size, count(*) AS partners,
       sum(servable)::BIGINT AS credited, greatest(credited - fleet_size, 0) AS excess
FROM pairs
GROUP BY supply_seq, city, supply_ts_ms, fleet_size
HAVING count(*) > 1
