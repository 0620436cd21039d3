SELECT reading_id, 'trucks_status' AS topic, ts_ms, truck_id,
       (try_cast(floor(raw_mileage) AS BIGINT) + (raw_mileage - floor(raw_mileage) >= 0.5)::INT) / 100 AS mileage,
       available, city, country,
       replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS header_value,
       '00000186A1' || a.code || hex(truck_id)
           || array_to_string(list_reverse(regexp_extract_all(hex(mileage::BIT::BLOB), '..')), '')
           || CASE WHEN available THEN '01' ELSE '00' END
           || b.code || hex(city) || c.code || hex(country) AS value_hex
FROM readings
JOIN cities USING (city)
JOIN varints a ON a.number = strlen(truck_id)
JOIN varints b ON b.number = strlen(city)
JOIN varints c ON c.number = strlen(country)
WHERE ts_ms IS NOT NULL AND available IS NOT NULL AND isfinite(raw_mileage) AND abs(raw_mileage) < 1e15
