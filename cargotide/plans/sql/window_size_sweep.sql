WITH lengths AS (
    SELECT unnest([5000, 10000, 30000, 60000, 300000])::BIGINT AS window_ms
), pooled AS (
    SELECT window_ms, city, count(*) FILTER (side = 'supply') AS supply, count(*) FILTER (side = 'demand') AS demand
    FROM kept_events, lengths
    GROUP BY window_ms, city, floor(ts_ms / window_ms)
)
SELECT window_ms, count(city) AS city_windows, count(*) FILTER (demand > supply) AS short_windows,
       coalesce(sum(least(supply, demand)), 0)::BIGINT AS served
FROM lengths
LEFT JOIN pooled USING (window_ms)
GROUP BY window_ms
