SELECT station_key, trip_date, trips_ended FROM net_flow WHERE trips_ended > 0
