${latest_state}
