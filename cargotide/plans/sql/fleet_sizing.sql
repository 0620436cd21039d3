WITH totals AS (
    SELECT city, sum(demand)::BIGINT AS total, max(demand) AS peak FROM balances GROUP BY city
), enough AS (
    SELECT city, fleet
    FROM (SELECT city, total, unnest(range(peak + 1)) AS fleet FROM totals)
    JOIN balances USING (city)
    GROUP BY city, total, fleet
    HAVING 100 * sum(least(fleet, demand)) >= 95 * total
)
SELECT city, country, special_laws, coalesce(total, 0) AS tasks, coalesce(peak, 0) AS peak_demand,
       coalesce((SELECT min(fleet) FROM enough e WHERE e.city = c.city), 0) AS fleet_needed,
       CASE WHEN number_of_citizens > 0 THEN 1000 * coalesce(total, 0) / number_of_citizens END AS tasks_per_1000
FROM cities c
LEFT JOIN totals USING (city)
