WITH others AS (
    SELECT station_id AS neighbour_id, station_name AS neighbour_name, latitude AS lat, longitude AS lng
    FROM placed_stations
), pairs AS (
    SELECT
        *,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
        ))) AS distance_m
    FROM placed_stations
    JOIN others ON latitude BETWEEN lat - 0.01 AND lat + 0.01 AND station_id != neighbour_id
)
SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(distance_m * 1000), neighbour_id)
        AS neighbour_rank,
    neighbour_id,
    distance_m,
    (station_name = neighbour_name) IS TRUE AS same_name
FROM pairs
WHERE distance_m <= 500
QUALIFY neighbour_rank <= 5
