SELECT ride_id, started_at, start_station_key, end_station_key FROM fct_trips
