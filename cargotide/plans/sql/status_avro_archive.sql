SELECT seq, ts_ms, truck_id, mileage, available, city, country FROM statuses WHERE COLUMNS(*) IS NOT NULL
