WITH nearest AS (
    SELECT seq, city, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(p.latitude - c.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(c.latitude)) * sin(radians(p.longitude - c.longitude) / 2) ** 2
           ))) AS km
    FROM positions p, centres c
    WHERE km <= 5
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY km, city) = 1
), marked AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) AS is_start
    FROM positions
    LEFT JOIN nearest USING (seq)
)
SELECT truck_id, visit_no, city, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS positions
FROM (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) AS visit_no
    FROM marked
    WHERE city IS NOT NULL
)
GROUP BY truck_id, visit_no, city
