SELECT
    ride_id,
    started_at,
    unnest(['start', 'end']) AS trip_end,
    unnest([start_station_id, end_station_id]) AS station_id,
    unnest([start_station_name, end_station_name]) AS station_name,
    unnest([start_lat, end_lat]) AS lat,
    unnest([start_lng, end_lng]) AS lng
FROM stg_trips
