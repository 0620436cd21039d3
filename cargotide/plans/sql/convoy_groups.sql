WITH RECURSIVE arrivals AS (
    SELECT * FROM positions WHERE latitude <> latitude_before OR longitude <> longitude_before
), links AS (
    SELECT a.truck_id, b.truck_id AS other_id
    FROM arrivals a
    JOIN arrivals b USING (latitude, longitude)
    WHERE a.truck_id <> b.truck_id AND abs(a.ts_ms - b.ts_ms) <= 30000
    GROUP BY ALL
    HAVING count(DISTINCT (latitude, longitude)) >= 3
), reached AS (
    SELECT truck_id, truck_id AS other_id FROM links
    UNION
    SELECT r.truck_id, l.other_id FROM reached r JOIN links l ON r.other_id = l.truck_id
)
SELECT truck_id, min(other_id) AS convoy_id, count(*) AS convoy_size,
       (SELECT count(*) FROM links l WHERE l.truck_id = r.truck_id) AS companions
FROM reached r
GROUP BY truck_id
