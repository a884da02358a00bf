WITH judged AS (
    SELECT
        *,
        CASE
            WHEN ride_id IS NULL THEN 'null_ride_id'
            WHEN count(*) OVER (PARTITION BY ride_id) > 1 THEN 'repeated_ride_id'
            WHEN ended_at IS NULL THEN 'null_ended_at'
            WHEN bike_type IN ('electric_bike', 'classic_bike') IS NOT TRUE THEN 'bad_bike_type'
            WHEN rider_type IN ('member', 'casual') IS NOT TRUE THEN 'bad_rider_type'
            WHEN start_station_id NOT IN (SELECT station_id FROM dim_station)
                OR end_station_id NOT IN (SELECT station_id FROM dim_station) THEN 'unplaced_station'
        END AS reason
    FROM stg_trips
)
SELECT ride_id, partition_month, started_at, ended_at, reason FROM judged WHERE reason IS NOT NULL
