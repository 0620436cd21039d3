SELECT city, sum(servable)::BIGINT AS number_of_tasks, max(ts_ms) AS ts_ms
FROM pairs
WHERE supply_seq IN (SELECT seq FROM supply_messages QUALIFY max(ts_ms) OVER (ORDER BY seq) - ts_ms <= 11000)
  AND demand_seq IN (SELECT seq FROM demand_messages QUALIFY max(ts_ms) OVER (ORDER BY seq) - ts_ms <= 11000)
GROUP BY city
