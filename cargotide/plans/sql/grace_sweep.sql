SELECT side, grace_ms::BIGINT AS grace_ms, count(seq) AS messages,
       count(*) FILTER (clock_ms >= window_start_ms + 10000 + grace_ms) AS late_messages,
       count(DISTINCT (city, window_start_ms)) FILTER (clock_ms >= window_start_ms + 10000 + grace_ms) AS windows_hit
FROM (SELECT side, unnest([0, 10, 100, 1000, 10000, 60000]) AS grace_ms FROM (VALUES ('supply'), ('demand')) s(side))
LEFT JOIN clocked_events USING (side)
GROUP BY side, grace_ms
