SELECT topic, frame_kind,
       CASE WHEN frame_kind = 'framed' THEN ('0x' || substr(value_hex, 3, 8))::BIGINT END AS schema_id,
       count(*) AS records, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS max_bytes
FROM (
    SELECT *, coalesce(octet_length(msg_value), 0) AS bytes,
           CASE WHEN msg_value IS NULL THEN 'no_value' WHEN bytes < 5 THEN 'too_short'
                WHEN value_hex LIKE '00%' THEN 'framed' ELSE 'unframed' END AS frame_kind
    FROM log_records
)
GROUP BY ALL
