SELECT seq, ts_ms, task_id, t.city, c.city IS NOT NULL AS known_city, country, number_of_citizens, special_laws
FROM tasks t
LEFT JOIN cities c ON t.city = c.city
