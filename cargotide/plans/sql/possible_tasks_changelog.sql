SELECT city, row_number() OVER history AS update_no, ts_ms, supply_seq, demand_seq, servable,
       (sum(servable) OVER history)::BIGINT AS number_of_tasks
FROM pairs
WINDOW history AS (PARTITION BY city ORDER BY ts_ms, supply_ts_ms, demand_ts_ms, supply_seq, demand_seq)
