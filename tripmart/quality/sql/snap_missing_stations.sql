WITH ends AS (
    SELECT ride_id, started_at, trip_end, lat, lng
    FROM stack_endpoints
    WHERE station_id IS NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), nearest AS (
    SELECT
        lat,
        lng,
        station_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
        ))) AS distance_m
    FROM (SELECT DISTINCT lat, lng FROM ends)
    JOIN placed_stations ON latitude BETWEEN lat - 0.01 AND lat + 0.01
    WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance_m, station_id) = 1
)
SELECT ride_id, started_at, trip_end, station_id, distance_m
FROM ends
LEFT JOIN nearest USING (lat, lng)
