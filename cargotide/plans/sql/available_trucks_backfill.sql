SELECT city, window_start_ms, messages AS fleet_size, country, ts_ms FROM final_counts WHERE side = 'supply'
