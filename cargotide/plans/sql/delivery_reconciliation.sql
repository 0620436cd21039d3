WITH acknowledged AS (
    SELECT topic, log_partition, log_offset, count(DISTINCT send_id) AS acknowledgements,
           min(send_id) AS send_id, arg_min_null(producer, send_id) AS producer
    FROM send_receipts
    WHERE error_text IS NULL AND log_partition IS NOT NULL AND log_offset IS NOT NULL
    GROUP BY topic, log_partition, log_offset
)
SELECT topic, log_partition, log_offset,
       CASE WHEN r.topic IS NULL THEN 'missing_record' WHEN acknowledgements IS NULL THEN 'no_receipt'
            WHEN acknowledgements > 1 THEN 'claimed_twice' END AS problem,
       coalesce(acknowledgements, 0) AS receipts, send_id, producer
FROM acknowledged
FULL JOIN log_records r USING (topic, log_partition, log_offset)
WHERE problem IS NOT NULL
