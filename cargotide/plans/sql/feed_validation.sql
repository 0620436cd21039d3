SELECT feed,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN city IS NULL THEN 'no_city'
            WHEN lacks_measure THEN 'no_measure' ELSE 'ok' END AS verdict,
       count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'truck_statuses' AS feed, seq, ts, location.city AS city, available IS NULL AS lacks_measure
    FROM truck_statuses
    UNION ALL SELECT 'logistic_tasks', seq, ts, city, false FROM logistic_tasks
    UNION ALL SELECT 'supply_counts', seq, ts, city, fleet_size IS NULL FROM supply_counts
    UNION ALL SELECT 'demand_counts', seq, ts, city, required_fleet IS NULL FROM demand_counts
)
GROUP BY ALL
