SELECT truck_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, latitude, longitude, count(*) AS positions
FROM (
    SELECT *,
           count(*) FILTER (latitude <> latitude_before OR longitude <> longitude_before OR ts_ms > ts_before + 60000)
                  OVER (PARTITION BY truck_id ORDER BY ts_ms, seq) AS run_no
    FROM positions
)
GROUP BY truck_id, run_no, latitude, longitude
HAVING end_ms - start_ms >= 120000
