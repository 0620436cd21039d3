SELECT *, demand - served AS unmet, supply - served AS idle, served / nullif(demand, 0) AS service_rate
FROM (
    SELECT CASE grouping(country, city, hour_ms) WHEN 0 THEN 'city_hour' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
                ELSE 'all' END AS grain,
           country, city, hour_ms, sum(supply)::BIGINT AS supply, sum(demand)::BIGINT AS demand,
           sum(least(supply, demand))::BIGINT AS served
    FROM balances
    LEFT JOIN cities USING (city)
    GROUP BY ROLLUP (country, city, hour_ms)
    HAVING count(*) > 0
)
