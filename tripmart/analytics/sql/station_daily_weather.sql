WITH rainfall AS (
    SELECT obs_date AS trip_date, site_id, latitude AS lat, longitude AS lng, highest / 10 AS prcp_mm
    FROM site_weather
    JOIN weather_sites USING (site_id)
    WHERE element_code = 'PRCP' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), nearest AS (
    SELECT
        station_key,
        trip_date,
        site_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
        ))) AS distance_m,
        prcp_mm
    FROM net_flow
    JOIN placed_stations ON station_id = station_key
    JOIN rainfall USING (trip_date)
    QUALIFY row_number() OVER (PARTITION BY station_key, trip_date ORDER BY distance_m, site_id) = 1
)
SELECT station_key, trip_date, trips_started, trips_ended, site_id, distance_m, prcp_mm
FROM net_flow
LEFT JOIN nearest USING (station_key, trip_date)
WHERE station_key != 'UNKNOWN'
