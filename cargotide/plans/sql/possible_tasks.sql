SELECT city, count(*) AS pair_count, sum(servable)::BIGINT AS number_of_tasks, max(ts_ms) AS ts_ms
FROM pairs
GROUP BY city
