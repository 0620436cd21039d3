SELECT s.city, sum(least(s.messages, d.messages))::BIGINT AS number_of_tasks
FROM final_counts s
JOIN final_counts d ON s.city = d.city AND d.ts_ms BETWEEN s.ts_ms - 5000 AND s.ts_ms + 5000
WHERE s.side = 'supply' AND d.side = 'demand'
GROUP BY s.city
