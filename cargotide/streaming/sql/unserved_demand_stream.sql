SELECT seq, city, ts_ms, required_fleet
FROM demand_messages
WHERE seq NOT IN (SELECT demand_seq FROM pairs)
  AND ts_ms + 16000 < (SELECT max(ts_ms) FROM supply_messages)
  AND ts_ms + 16000 < (SELECT max(ts_ms) FROM demand_messages)
