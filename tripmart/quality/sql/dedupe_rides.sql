SELECT *, count(*) OVER (PARTITION BY ride_id) AS copies
FROM landed_trips
WHERE ride_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ride_id
    ORDER BY
        started_at DESC NULLS LAST, ended_at DESC NULLS LAST, rideable_type,
        start_station_name, start_station_id, end_station_name, end_station_id,
        start_lat, start_lng, end_lat, end_lng, member_casual
)
