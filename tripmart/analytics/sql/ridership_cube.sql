SELECT
    grouping(year_month, station_group, rider_type, bike_type)::INT AS rolled_up,
    year_month,
    station_group,
    rider_type,
    bike_type,
    count(*) AS trips,
    count(*) FILTER (is_round_trip) AS round_trips,
    count(DISTINCT start_station_key) FILTER (start_station_key != 'UNKNOWN') AS start_stations,
    avg(duration_seconds) FILTER (is_valid_duration) AS avg_duration_seconds
FROM fct_trips
JOIN dim_date ON date_day = trip_date
LEFT JOIN keyed_stations ON station_id = start_station_key
GROUP BY CUBE (year_month, station_group, rider_type, bike_type)
HAVING trips > 0
