-- One row per key: the key UNKNOWN belongs to the sentinel, even beside a real id of that name.
SELECT * FROM dim_station WHERE (station_id = 'UNKNOWN') = (station_group = 'unknown')
