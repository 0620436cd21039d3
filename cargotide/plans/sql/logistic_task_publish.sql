SELECT seq, 'logistic_tasks' AS topic, ts_ms,
       replace(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS header_value,
       '00000186A2' || a.code || hex(task_id) || b.code || hex(city) AS value_hex
FROM tasks
JOIN varints a ON a.number = strlen(task_id)
JOIN varints b ON b.number = strlen(city)
WHERE ts_ms IS NOT NULL
