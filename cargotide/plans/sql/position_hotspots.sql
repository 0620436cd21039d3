WITH RECURSIVE cells AS (
    SELECT floor(lat_text::DECIMAL(28, 24) * 100)::INT AS lat_cell,
           floor(lon_text::DECIMAL(28, 24) * 100)::INT AS lon_cell,
           count(DISTINCT (truck_id, minute_ms)) AS truck_minutes
    FROM positions
    GROUP BY ALL
), busy AS (
    SELECT *, [lat_cell, lon_cell] AS cell FROM cells
    QUALIFY truck_minutes * count(*) OVER () >= sum(truck_minutes) OVER ()
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM busy a
    JOIN busy b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1
), reached AS (
    -- Only a cell without a smaller neighbour can be the smallest of its zone.
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
)
SELECT lat_cell, lon_cell, truck_minutes, smallest[1] AS zone_lat_cell, smallest[2] AS zone_lon_cell,
       count(*) OVER (PARTITION BY smallest) AS zone_cells
FROM busy
JOIN (SELECT cell, min(origin) AS smallest FROM reached GROUP BY cell) USING (cell)
