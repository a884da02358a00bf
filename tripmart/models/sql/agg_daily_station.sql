SELECT station_key, trip_date, station_name, station_group, flow.* EXCLUDE (station_key, trip_date)
FROM net_flow AS flow
LEFT JOIN dim_station ON station_id = station_key
