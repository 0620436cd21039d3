SELECT tolerance_ms::BIGINT AS tolerance_ms, count(city) AS pair_count,
       coalesce(sum(servable), 0)::BIGINT AS number_of_tasks,
       count(DISTINCT supply_seq) AS supply_matched, count(DISTINCT demand_seq) AS demand_matched
FROM (SELECT unnest([0, 1000, 2000, 5000, 10000, 30000]) AS tolerance_ms)
LEFT JOIN pairs_within_30_seconds ON distance_ms <= tolerance_ms
GROUP BY tolerance_ms
