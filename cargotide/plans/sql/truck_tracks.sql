SELECT truck_id, count(*) AS positions, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(*) FILTER (is_jump) AS jumps, coalesce(sum(hop_km) FILTER (NOT is_jump), 0) AS distance_km
FROM (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(latitude - latitude_before) / 2) ** 2 + cos(radians(latitude))
               * cos(radians(latitude_before)) * sin(radians(longitude - longitude_before) / 2) ** 2
           ))) AS hop_km,
           hop_km > 2 + 0.05 * (ts_ms - ts_before) / 1000 AS is_jump
    FROM positions
)
GROUP BY truck_id
