SELECT seq, city AS msg_key, ts_ms, truck_id, mileage, country
FROM statuses
WHERE available AND ts_ms IS NOT NULL AND city IS NOT NULL
