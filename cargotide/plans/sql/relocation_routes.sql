WITH RECURSIVE regular AS (
    SELECT from_city, to_city FROM city_moves
    GROUP BY from_city, to_city
    QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY from_city)
), links AS (
    SELECT from_city, to_city, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
           ))) AS km
    FROM regular
    JOIN centres a ON a.city = from_city
    JOIN centres b ON b.city = to_city
), walks AS (
    SELECT from_city, to_city, 1 AS hops, km FROM links
    UNION ALL
    SELECT w.from_city, l.to_city, hops + 1, min(w.km + l.km)
    FROM walks w
    JOIN links l ON w.to_city = l.from_city
    WHERE hops < (SELECT count(*) FROM cities)
    GROUP BY ALL
)
SELECT from_city, to_city, min(km) AS distance_km, min(hops) AS fewest_links
FROM walks
WHERE from_city <> to_city
GROUP BY from_city, to_city
