SELECT reading_id, 'LOCATION' AS topic, ts_ms, truck_id,
       regexp_replace(printf('%.2f', latitude), '\.00$|0$', '')
           || ',' || regexp_replace(printf('%.2f', longitude), '\.00$|0$', '') AS location,
       json_object('truckId', truck_id, 'location', location)::VARCHAR AS payload
FROM readings
WHERE ts_ms IS NOT NULL AND truck_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
