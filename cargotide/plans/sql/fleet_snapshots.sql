WITH reports AS (
    SELECT *, least(lead(ts_ms) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq), ts_ms + 300000) AS until_ms
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL AND city IS NOT NULL
)
SELECT snapshot_ms, city, count(*) AS trucks, count(*) FILTER (available) AS available_trucks
FROM (SELECT *, unnest(range(ceil(ts_ms / 60000)::BIGINT * 60000, until_ms, 60000)) AS snapshot_ms FROM reports)
GROUP BY snapshot_ms, city
