WITH counted AS (
    SELECT *, count(station_name) OVER (PARTITION BY station_id, station_name) AS name_count
    FROM placed_observations
)
SELECT
    station_id,
    first(station_name ORDER BY name_count DESC, station_name) AS station_name,
    quantile_cont(lat, 0.5) AS latitude,
    quantile_cont(lng, 0.5) AS longitude,
    count(*) AS observation_count
FROM counted
GROUP BY station_id
