-- Stored feeds arrive in one micro-batch, so their late rows count.
SELECT city, window_start_ms, supply, demand, greatest(demand - supply, 0) AS shortage
FROM balances
WHERE window_start_ms + 10010 <= (SELECT max(ts_ms) FROM kept_events WHERE side = 'supply')
  AND window_start_ms + 10010 <= (SELECT max(ts_ms) FROM kept_events WHERE side = 'demand')
