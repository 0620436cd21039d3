SELECT truck_id, floor(ts_ms / 86400000)::BIGINT * 86400000 AS day_ms, count(*) AS readings,
       coalesce(sum(step) FILTER (step BETWEEN 0 AND 100), 0) AS distance,
       coalesce(sum(step) FILTER (step BETWEEN 0 AND 100 AND was_available), 0) AS empty_distance,
       count(*) FILTER (step < 0) AS falls, count(*) FILTER (step > 100) AS spikes
FROM (
    SELECT *, mileage - lag(mileage) OVER history AS step, lag(available) OVER history AS was_available
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(mileage) AND mileage > 0
    WINDOW history AS (PARTITION BY truck_id ORDER BY ts_ms, seq)
)
GROUP BY ALL
