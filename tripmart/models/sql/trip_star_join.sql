SELECT
    ride_id,
    started_at,
    duration_seconds,
    rider_type,
    start_station_key,
    origin.station_name AS start_station_name,
    origin.station_group AS start_station_group,
    end_station_key,
    destination.station_name AS end_station_name,
    destination.station_group AS end_station_group,
    iso_week,
    year_month
FROM fct_trips
JOIN dim_date ON date_day = trip_date
LEFT JOIN keyed_stations AS origin ON origin.station_id = start_station_key
LEFT JOIN keyed_stations AS destination ON destination.station_id = end_station_key
