WITH ends AS (
    SELECT
        *,
        unnest([start_station_key, end_station_key]) AS station_key,
        unnest([true, false]) AS departs
    FROM fct_trips
), timed AS (
    SELECT *, IF(departs AND is_valid_duration, round(duration_minutes * 100), NULL)::BIGINT AS cents
    FROM ends
)
SELECT
    station_key,
    trip_date,
    count(*) FILTER (departs) AS trips_started,
    count(*) FILTER (NOT departs) AS trips_ended,
    trips_ended - trips_started AS net_flow,
    ((2 * sum(cents) + count(cents)) // (2 * count(cents)))::BIGINT / 100 AS avg_duration_minutes,
    count(*) FILTER (departs AND rider_type = 'member') AS member_trips,
    count(*) FILTER (departs AND rider_type = 'casual') AS casual_trips,
    count(*) FILTER (departs AND bike_type = 'electric_bike') AS electric_trips
FROM timed
GROUP BY station_key, trip_date
