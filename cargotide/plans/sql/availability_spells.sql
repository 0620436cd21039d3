WITH marked AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER history OR available <> lag(available) OVER history AS is_start
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND available IS NOT NULL AND city IS NOT NULL
    WINDOW history AS (PARTITION BY truck_id ORDER BY ts_ms, seq)
)
SELECT truck_id, spell_no, city, available, min(ts_ms) AS valid_from_ms,
       lead(min(ts_ms)) OVER (PARTITION BY truck_id ORDER BY spell_no) AS valid_to_ms, count(*) AS reports
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) AS spell_no FROM marked)
GROUP BY truck_id, spell_no, city, available
