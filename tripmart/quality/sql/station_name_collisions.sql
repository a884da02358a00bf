SELECT
    station_id,
    station_name,
    count(*) AS observations,
    count(*) OVER (PARTITION BY station_id) AS names_for_id,
    count(*) OVER (PARTITION BY station_name) AS ids_for_name
FROM int_station_observations
WHERE station_name IS NOT NULL
GROUP BY station_id, station_name
QUALIFY names_for_id > 1 OR ids_for_name > 1
