WITH distances AS (
    SELECT
        station_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ^ 2
        ))) AS metres
    FROM int_station_observations
    JOIN placed_stations USING (station_id)
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT
    station_id,
    count(*) AS observations,
    count(*) FILTER (metres > 100) AS far_observations,
    avg(metres) AS mean_m,
    quantile_cont(metres, 0.95) AS p95_m,
    max(metres) AS max_m
FROM distances
GROUP BY station_id
