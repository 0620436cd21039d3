SELECT topic, log_partition, count(*) FILTER (error_text IS NULL) AS delivered, count(error_text) AS failed,
       min(log_offset) FILTER (error_text IS NULL) AS first_offset,
       max(log_offset) FILTER (error_text IS NULL) AS last_offset,
       delivered / nullif(sum(delivered) OVER (PARTITION BY topic), 0) AS topic_share
FROM (SELECT DISTINCT * FROM send_receipts)
GROUP BY topic, log_partition
