SELECT
    ride_id,
    started_at,
    coalesce(start_station_id, 'UNKNOWN') AS start_station_key,
    origin.version AS start_version,
    origin.station_name AS start_station_name,
    coalesce(end_station_id, 'UNKNOWN') AS end_station_key,
    destination.version AS end_version,
    destination.station_name AS end_station_name
FROM stg_trips
ASOF LEFT JOIN station_history AS origin
    ON origin.station_id = start_station_id AND origin.valid_from <= started_at::DATE
ASOF LEFT JOIN station_history AS destination
    ON destination.station_id = end_station_id AND destination.valid_from <= started_at::DATE
