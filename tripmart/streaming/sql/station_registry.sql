SELECT
    station_id,
    first(station_name ORDER BY station_name IS NULL, started_at DESC, station_name) AS latest_name,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen,
    count(*) AS sightings
FROM stack_endpoints
WHERE station_id IS NOT NULL
GROUP BY station_id
