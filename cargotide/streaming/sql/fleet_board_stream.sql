WITH last_statuses AS (
    SELECT truck_id, ts_ms AS status_ms, available, city FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ts_ms DESC, seq DESC) = 1
), last_positions AS (
    SELECT truck_id, ts_ms AS position_ms, latitude, longitude FROM positions
    QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT * FROM last_statuses FULL JOIN last_positions USING (truck_id)
