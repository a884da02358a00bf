SELECT station_id, station_name, lat, lng FROM stack_endpoints WHERE station_id IS NOT NULL
