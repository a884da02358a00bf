SELECT
    ride_id,
    bike_type,
    rider_type,
    partition_month,
    started_at,
    ended_at,
    date_sub('second', date_trunc('second', started_at), date_trunc('second', ended_at))
        AS duration_seconds,
    start_station_name,
    start_station_id,
    end_station_name,
    end_station_id,
    start_lat,
    start_lng,
    end_lat,
    end_lng,
    start_station_id IS NULL AS is_missing_start_station,
    end_station_id IS NULL AS is_missing_end_station,
    (end_lat + end_lng) IS NULL AS is_missing_end_coords,
    duration_seconds > 86400 AS is_implausible_duration,
    duration_seconds <= 0 AS is_nonpositive_duration
FROM blank_to_null
