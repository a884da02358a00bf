SELECT
    ride_id,
    coalesce(start_station_id, 'UNKNOWN') AS start_station_key,
    coalesce(end_station_id, 'UNKNOWN') AS end_station_key,
    started_at::DATE AS trip_date,
    started_at,
    ended_at,
    duration_seconds,
    round(duration_seconds / 60, 2) AS duration_minutes,
    bike_type,
    rider_type,
    hour(started_at) AS start_hour,
    strftime(started_at, '%A') AS day_name,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    (start_station_id = end_station_id) IS TRUE AS is_round_trip,
    duration_seconds BETWEEN 1 AND 86400 AS is_valid_duration,
    is_missing_start_station,
    is_missing_end_station,
    is_implausible_duration
FROM stg_trips
