SELECT country, hour_ms, (row_number() OVER (PARTITION BY country, hour_ms ORDER BY unmet DESC, city))::INT AS place,
       city, demand, unmet
FROM (
    SELECT city, hour_ms, sum(demand)::BIGINT AS demand, sum(greatest(demand - supply, 0))::BIGINT AS unmet
    FROM balances
    GROUP BY city, hour_ms
)
JOIN cities USING (city)
WHERE unmet > 0
QUALIFY place <= 3
