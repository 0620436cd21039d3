WITH candidates AS (
    SELECT *, floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM readings
    WHERE ts_ms IS NOT NULL AND truck_id IS NOT NULL AND available IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY truck_id, minute_ms ORDER BY read_at DESC, reading_id DESC) = 1
        AND available
), measured AS (
    SELECT c.city, minute_ms, truck_id, reading_id, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(p.latitude - c.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(p.longitude - c.longitude) / 2) ** 2
           ))) AS distance_km
    FROM candidates p, centres c
)
SELECT city, minute_ms,
       (row_number() OVER (PARTITION BY city, minute_ms ORDER BY round(distance_km * 1000), truck_id))::INT AS place,
       truck_id, reading_id, distance_km
FROM measured
WHERE distance_km <= 30
QUALIFY place <= 3
