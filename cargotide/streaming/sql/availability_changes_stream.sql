WITH fresh AS (
    SELECT * FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL
    WINDOW earlier AS (PARTITION BY truck_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts_ms > max(ts_ms) OVER earlier, true)
), changes AS (
    SELECT * FROM fresh QUALIFY available IS DISTINCT FROM lag(available) OVER (PARTITION BY truck_id ORDER BY seq)
)
SELECT seq, truck_id, ts_ms, available, city,
       ts_ms - lag(ts_ms) OVER (PARTITION BY truck_id ORDER BY seq) AS previous_state_ms
FROM changes
