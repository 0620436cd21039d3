WITH RECURSIVE degrees AS (
    SELECT city, (SELECT count(*) FROM city_moves WHERE to_city = city) AS moves_in,
           (SELECT count(*) FROM city_moves WHERE from_city = city) AS moves_out, count(*) OVER () AS city_count
    FROM cities
), shares AS (
    SELECT a.city AS from_city, b.city AS to_city,
           CASE WHEN moves_out = 0 THEN 1 / city_count
                ELSE 0.15::DOUBLE / city_count + 0.85::DOUBLE / moves_out
                     * (SELECT count(*) FROM city_moves m WHERE m.from_city = a.city AND m.to_city = b.city)
           END AS share
    FROM degrees a, cities b
), scores AS (
    SELECT 0 AS step, city, 1 / city_count AS score FROM degrees
    UNION ALL
    SELECT step + 1, to_city, sum(score * share)
    FROM scores
    JOIN shares ON city = from_city
    WHERE step < 30
    GROUP BY ALL
)
SELECT city, moves_in, moves_out, score FROM degrees JOIN scores USING (city) WHERE step = 30
