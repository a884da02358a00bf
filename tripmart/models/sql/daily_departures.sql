SELECT * EXCLUDE (trips_ended, net_flow) FROM net_flow WHERE trips_started > 0
