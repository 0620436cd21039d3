SELECT minute_ms, floor(lat_text::DECIMAL(28, 24) * 10)::INT AS lat_cell,
       floor(lon_text::DECIMAL(28, 24) * 10)::INT AS lon_cell, count(*) AS positions, count(DISTINCT truck_id) AS trucks
FROM positions
WHERE minute_ms + 60010 <= (SELECT max(ts_ms) FROM positions)
GROUP BY ALL
