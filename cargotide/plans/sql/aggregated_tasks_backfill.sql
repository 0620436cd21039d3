SELECT city, window_start_ms, messages AS required_fleet, ts_ms FROM final_counts WHERE side = 'demand'
