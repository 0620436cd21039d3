SELECT truck_id, count(*) AS reports,
       coalesce(sum(gap_ms) FILTER (gap_ms <= 60000 AND NOT available), 0)::BIGINT AS busy_ms,
       coalesce(sum(gap_ms) FILTER (gap_ms <= 60000 AND available), 0)::BIGINT AS available_ms,
       coalesce(sum(gap_ms) FILTER (gap_ms > 60000), 0)::BIGINT AS unobserved_ms,
       busy_ms / nullif(busy_ms + available_ms, 0) AS utilization
FROM (
    SELECT *, lead(ts_ms) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) - ts_ms AS gap_ms
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL
)
GROUP BY truck_id
