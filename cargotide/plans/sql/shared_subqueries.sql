-- Named subqueries that the other files build on. They aim to be obviously right, not fast.
WITH statuses AS (
    SELECT seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, truck_id, mileage, available,
           location.city AS city, location.country AS country
    FROM truck_statuses
), tasks AS (
    SELECT seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, task_id, city FROM logistic_tasks
), readings AS (
    SELECT DISTINCT ON (reading_id) *, floor(epoch_us(read_at) / 1000)::BIGINT AS ts_ms FROM truck_readings
), log_records AS (
    SELECT DISTINCT ON (topic, log_partition, log_offset)
           *, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, hex(msg_value) AS value_hex
    FROM topic_log
), centres AS (
    SELECT city, latitude, longitude FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180

-- Counting.
), kept_events AS (
    SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start_ms,
           floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms
    FROM (
        SELECT 'supply' AS side, seq, ts_ms, truck_id AS message_id, city, country FROM statuses WHERE available
        UNION ALL
        SELECT 'demand', seq, ts_ms, task_id, city, NULL FROM tasks
    )
    WHERE ts_ms IS NOT NULL AND city IS NOT NULL
), clocked_events AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY side ORDER BY seq) AS clock_ms,
           clock_ms >= window_start_ms + 10010 AS is_late,
           max(ts_ms) OVER (PARTITION BY side) >= window_start_ms + 10010 AS is_closed
    FROM kept_events
), final_counts AS (
    SELECT side, city, window_start_ms, count(*) AS messages, arg_max_null(country, seq) AS country,
           max(ts_ms) AS ts_ms
    FROM clocked_events
    WHERE is_closed AND NOT is_late
    GROUP BY ALL
), balances AS (
    SELECT city, window_start_ms, floor(window_start_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
           count(*) FILTER (side = 'supply') AS supply, count(*) FILTER (side = 'demand') AS demand
    FROM kept_events
    GROUP BY ALL

-- Matching.
), supply_messages AS (
    SELECT seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, city, fleet_size::BIGINT AS fleet_size, country
    FROM supply_counts
    WHERE ts IS NOT NULL AND city IS NOT NULL AND fleet_size IS NOT NULL
), demand_messages AS (
    SELECT seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, city, required_fleet::BIGINT AS required_fleet
    FROM demand_counts
    WHERE ts IS NOT NULL AND city IS NOT NULL AND required_fleet IS NOT NULL
), pairs_within_30_seconds AS (
    SELECT s.seq AS supply_seq, d.seq AS demand_seq, s.city, s.ts_ms AS supply_ts_ms, d.ts_ms AS demand_ts_ms,
           greatest(s.ts_ms, d.ts_ms) AS ts_ms, fleet_size, required_fleet,
           least(fleet_size, required_fleet) AS servable, abs(s.ts_ms - d.ts_ms) AS distance_ms
    FROM supply_messages s
    JOIN demand_messages d ON s.city = d.city AND d.ts_ms BETWEEN s.ts_ms - 30000 AND s.ts_ms + 30000
), pairs AS (
    SELECT * EXCLUDE (distance_ms) FROM pairs_within_30_seconds WHERE distance_ms <= 5000

-- Positions and moves.
), position_members AS (
    SELECT seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
           CASE WHEN json_valid(payload) THEN payload END AS document,
           CASE WHEN json_type(document, '$.truckId') = 'VARCHAR' THEN document ->> '$.truckId' END AS truck_id,
           CASE WHEN json_type(document, '$.location') = 'VARCHAR' THEN document ->> '$.location' END AS location
    FROM location_messages
), parsed_positions AS (
    SELECT seq, ts_ms, truck_id, split_part(location, ',', 1) AS lat_text, split_part(location, ',', 2) AS lon_text,
           try_cast(lat_text AS DOUBLE) + 0.0 AS latitude, try_cast(lon_text AS DOUBLE) + 0.0 AS longitude,
           CASE WHEN ts_ms IS NULL THEN 'no_time'
                WHEN truck_id IS NULL OR location IS NULL THEN 'bad_payload'
                WHEN NOT regexp_full_match(location, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') THEN 'bad_location'
                WHEN regexp_matches(location, '^-?0*90\.0*[1-9]|,-?0*180\.0*[1-9]') THEN 'out_of_range'
                WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'ok'
                ELSE 'out_of_range' END AS verdict
    FROM position_members
), positions AS (
    SELECT *, floor(ts_ms / 60000)::BIGINT * 60000 AS minute_ms, lag(ts_ms) OVER track AS ts_before,
           lag(latitude) OVER track AS latitude_before, lag(longitude) OVER track AS longitude_before
    FROM parsed_positions
    WHERE verdict = 'ok'
    WINDOW track AS (PARTITION BY truck_id ORDER BY ts_ms, seq)
), city_moves AS (
    SELECT truck_id, lag(city) OVER history AS from_city, city AS to_city,
           available AND lag(available) OVER history AS is_empty
    FROM statuses
    WHERE truck_id IS NOT NULL AND ts_ms IS NOT NULL AND city IN (SELECT city FROM cities)
    WINDOW history AS (PARTITION BY truck_id ORDER BY ts_ms, seq)
    QUALIFY from_city <> to_city

-- Avro. The varint of every length or count that can occur is listed, and decoding looks varints up in that list.
), varints AS (
    SELECT number, CASE WHEN number < 0 THEN -2 * number - 1 ELSE 2 * number END AS zigzag,
           array_to_string([
               printf('%02X', ((zigzag >> bits) & 127) + CASE WHEN (zigzag >> bits) > 127 THEN 128 ELSE 0 END)
               FOR bits IN [0, 7, 14, 21, 28] IF bits = 0 OR (zigzag >> bits) > 0
           ], '') AS code
    FROM (
        SELECT range AS number FROM range(100000)
        UNION SELECT fleet_size FROM supply_messages
        UNION SELECT required_fleet FROM demand_messages
    )
), first_strings AS (
    SELECT r.*, substr(value_hex, 11 + len(code), 2 * number) AS id_hex,
           11 + len(code) + 2 * number AS after_id,
           after_id + CASE WHEN topic = 'trucks_status' THEN 18 ELSE 0 END AS city_at
    FROM log_records r
    LEFT JOIN varints ON code = regexp_extract(substr(value_hex, 11), '^([89A-F].)*[0-7].')
    WHERE topic IN ('trucks_status', 'logistic_tasks')
), second_strings AS (
    SELECT r.*, substr(value_hex, city_at + len(code), 2 * number) AS city_hex,
           city_at + len(code) + 2 * number AS after_city
    FROM first_strings r
    LEFT JOIN varints ON code = regexp_extract(substr(value_hex, city_at), '^([89A-F].)*[0-7].')
), decoded_tasks AS (
    SELECT log_partition, log_offset, ts_ms, try(decode(unhex(id_hex))) AS task_id,
           try(decode(unhex(city_hex))) AS city
    FROM second_strings
    WHERE topic = 'logistic_tasks' AND value_hex LIKE '00000186A2%' AND after_city = len(value_hex) + 1
      AND task_id IS NOT NULL AND city IS NOT NULL
), decoded_statuses AS (
    SELECT log_partition, log_offset, ts_ms, try(decode(unhex(id_hex))) AS truck_id,
           try(unhex(array_to_string(
               [substr(value_hex, after_id + 2 * byte, 2) FOR byte IN [7, 6, 5, 4, 3, 2, 1, 0]], ''
           ))::BIT::DOUBLE) AS mileage,
           CASE substr(value_hex, after_id + 16, 2) WHEN '00' THEN false WHEN '01' THEN true END AS available,
           try(decode(unhex(city_hex))) AS city,
           try(decode(unhex(substr(value_hex, after_city + len(code))))) AS country,
           CASE WHEN value_hex IS NULL THEN 'no_value'
                WHEN value_hex NOT LIKE '00________%' THEN 'bad_frame'
                WHEN value_hex NOT LIKE '00000186A1%' THEN 'wrong_schema'
                WHEN after_city + len(code) + 2 * number = len(value_hex) + 1
                     AND truck_id || available || city || country IS NOT NULL THEN 'ok'
                ELSE 'bad_body' END AS verdict
    FROM second_strings
    LEFT JOIN varints ON code = regexp_extract(substr(value_hex, after_city), '^([89A-F].)*[0-7].')
    WHERE topic = 'trucks_status'
)
