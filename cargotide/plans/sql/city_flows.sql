SELECT from_city, to_city, count(*) AS moves, count(DISTINCT truck_id) AS trucks,
       count(*) FILTER (is_empty) AS empty_moves, a.country <> b.country AS cross_border
FROM city_moves
JOIN cities a ON a.city = from_city
JOIN cities b ON b.city = to_city
GROUP BY ALL
