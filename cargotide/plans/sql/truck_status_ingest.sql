SELECT log_partition, log_offset, ts_ms, verdict, truck_id, mileage, available, city, country
FROM decoded_statuses WHERE verdict = 'ok'
UNION ALL
SELECT log_partition, log_offset, ts_ms, verdict, NULL, NULL, NULL, NULL, NULL
FROM decoded_statuses WHERE verdict <> 'ok'
