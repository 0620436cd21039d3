SELECT 'available_trucks' AS topic, seq, hex(city) AS key_hex,
       '00000186A3' || a.code || b.code || hex(city) || c.code || hex(country) AS value_hex, ts_ms
FROM supply_messages
JOIN varints a ON a.number = fleet_size
JOIN varints b ON b.number = strlen(city)
JOIN varints c ON c.number = strlen(country)
UNION ALL
SELECT 'aggregated_tasks', seq, hex(city), '00000186A4' || a.code || b.code || hex(city), ts_ms
FROM demand_messages
JOIN varints a ON a.number = required_fleet
JOIN varints b ON b.number = strlen(city)
