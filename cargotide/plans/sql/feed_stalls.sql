WITH marks AS (
    SELECT delivery_no, floor(epoch_us(delivered_at) / 1000)::BIGINT AS delivered_ms,
           unnest(['truck_statuses', 'logistic_tasks', 'location_messages']) AS feed,
           unnest([status_seq, task_seq, position_seq]) AS reached
    FROM feed_deliveries
), arrivals AS (
    SELECT m.*, coalesce(
        (SELECT min(delivery_no) FROM marks WHERE marks.feed = m.feed AND reached >= m.seq),
        (SELECT max(delivery_no) FROM marks)
    ) AS delivery_no
    FROM (
        SELECT 'truck_statuses' AS feed, seq, ts_ms FROM statuses
        UNION ALL SELECT 'logistic_tasks', seq, ts_ms FROM tasks
        UNION ALL SELECT 'location_messages', seq, ts_ms FROM position_members
    ) m
), per_delivery AS (
    SELECT feed, delivery_no, delivered_ms, count(seq) AS messages, max(ts_ms) AS ts_ms
    FROM marks LEFT JOIN arrivals USING (feed, delivery_no)
    GROUP BY ALL
)
SELECT feed, delivery_no, delivered_ms, messages,
       delivered_ms - max(CASE WHEN messages > 0 THEN delivered_ms END) OVER so_far AS silent_ms,
       delivered_ms - max(ts_ms) OVER so_far AS lag_ms
FROM per_delivery
WINDOW so_far AS (PARTITION BY feed ORDER BY delivery_no)
