WITH cells AS (
    SELECT *, trip_end || unnest(['_lat', '_lng']) AS column_name, unnest([lat, lng]) AS degrees
    FROM stack_endpoints
)
SELECT column_name, station_id, ride_id, started_at
FROM cells
WHERE station_id != 'UNKNOWN' AND degrees IS NULL
