SELECT city, min(window_start_ms) AS start_ms, max(window_start_ms) + 10000 AS end_ms, count(*) AS window_count,
       sum(demand - supply)::BIGINT AS unmet, max(demand - supply) AS peak_unmet
FROM (
    SELECT *, window_start_ms - 10000 * row_number() OVER (PARTITION BY city ORDER BY window_start_ms) AS streak
    FROM balances
    WHERE demand > supply
)
GROUP BY city, streak
HAVING count(*) >= 3
