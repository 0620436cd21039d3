WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY window_start_ms) AS nth FROM balances
), queue AS (
    SELECT city, nth, window_start_ms, supply, demand, least(supply, demand) AS served, demand - served AS backlog
    FROM numbered
    WHERE nth = 1
    UNION ALL
    SELECT n.city, n.nth, n.window_start_ms, n.supply, n.demand, least(n.supply, q.backlog + n.demand),
           greatest(q.backlog + n.demand - n.supply, 0)
    FROM queue q
    JOIN numbered n ON n.city = q.city AND n.nth = q.nth + 1
)
SELECT * EXCLUDE (nth) FROM queue
