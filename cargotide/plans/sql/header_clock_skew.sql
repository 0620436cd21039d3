WITH stamps AS (
    SELECT topic, log_partition, ts_ms, [entry FOR entry IN headers IF entry.key = 'Timestamp'][-1] AS stamp,
           try(decode(stamp['value'])) AS stamp_text
    FROM log_records
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(stamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
                   THEN epoch_ms(try_cast(stamp_text[:19] AS TIMESTAMP))
                        + rpad(regexp_extract(stamp_text, '\.(\d+)', 1), 3, '0')::INT END AS sent_ms,
           sent_ms - ts_ms AS skew
    FROM stamps
)
SELECT topic, log_partition, count(*) AS records, count(*) FILTER (stamp IS NULL) AS no_header,
       count(*) FILTER (stamp IS NOT NULL AND sent_ms IS NULL) AS bad_header, count(skew) AS compared,
       count(*) FILTER (abs(skew) > 1000) AS skewed, min(skew) AS min_skew_ms, max(skew) AS max_skew_ms
FROM parsed
GROUP BY topic, log_partition
