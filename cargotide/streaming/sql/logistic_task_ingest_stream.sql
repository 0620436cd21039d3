SELECT log_partition, log_offset, ts_ms, task_id, city FROM decoded_tasks
