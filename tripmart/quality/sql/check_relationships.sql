WITH keys AS (
    SELECT
        trip_end || '_station_key' AS column_name,
        coalesce(station_id, 'UNKNOWN') AS station_key,
        ride_id,
        started_at
    FROM stack_endpoints
)
SELECT * FROM keys ANTI JOIN dim_station ON station_id = station_key
