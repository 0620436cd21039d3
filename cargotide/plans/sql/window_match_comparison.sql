SELECT city, count(*) FILTER (near) AS near_pairs, coalesce(sum(servable) FILTER (near), 0)::BIGINT AS near_total,
       count(*) FILTER (same) AS window_pairs, coalesce(sum(servable) FILTER (same), 0)::BIGINT AS window_total,
       count(*) FILTER (near AND NOT same) AS cross_window_pairs, count(*) FILTER (same AND NOT near) AS missed_pairs
FROM (
    SELECT *, distance_ms <= 5000 AS near, floor(supply_ts_ms / 10000) = floor(demand_ts_ms / 10000) AS same
    FROM pairs_within_30_seconds
)
WHERE near OR same
GROUP BY city
