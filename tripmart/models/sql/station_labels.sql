SELECT station_id, station_name, station_group FROM dim_station
