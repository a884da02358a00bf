WITH cells AS (
    SELECT
        unnest([
            IF(ride_id IS NULL, 'ride_id', NULL),
            IF(started_at IS NULL, 'started_at', NULL),
            IF(ended_at IS NULL, 'ended_at', NULL),
            IF(duration_seconds IS NULL, 'duration_seconds', NULL),
            IF(rider_type IS NULL, 'rider_type', NULL),
            IF(bike_type IS NULL, 'bike_type', NULL),
            IF(partition_month IS NULL, 'partition_month', NULL),
            IF(is_missing_start_station IS NULL, 'is_missing_start_station', NULL),
            IF(is_missing_end_station IS NULL, 'is_missing_end_station', NULL),
            IF(is_implausible_duration IS NULL, 'is_implausible_duration', NULL),
            IF(is_nonpositive_duration IS NULL, 'is_nonpositive_duration', NULL)
        ]) AS column_name,
        ride_id,
        partition_month,
        started_at
    FROM stg_trips
)
SELECT * FROM cells WHERE column_name IS NOT NULL
