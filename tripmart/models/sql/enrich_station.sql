SELECT flow.*, station_name, station_group
FROM net_flow AS flow
LEFT JOIN dim_station ON station_id = station_key
